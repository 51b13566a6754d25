"""Exact substring deduplication across the corpus, using difference-cover suffix arrays.

A window is the ``length`` bytes starting at a position in a text. A single suffix array over the corpus would make
equal windows adjacent, but building it would shuffle several records per byte. Only suffixes that start with equal
windows need to be co-located, so Spark partitions them into buckets by content and builds one array per bucket.

1. Equal windows have equal anchors, so a window whose anchor occurs only once in the corpus has no duplicates.
2. Every other anchor is assigned an owner: one of the text chunks that contain it. Consecutive anchors of a
   copied passage usually have the same owner, so the passage is shuffled to that owner as a single segment.
3. Owners are hashed into buckets. Each bucket sorts its suffixes, compares adjacent prefixes, and reports every
   occurrence of a window except the first.
4. A skewed owner that exceeds the bucket size is split. Each split drops its local duplicates and forwards the
   rest, which go through the same steps with whole windows as anchors, until no owner is too large.

Hashes only determine partitioning. Window equality is always checked on the actual bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwatch.llm.anchors import MAX_BYTES, find_anchor_runs
from basketwatch.llm.arrays import remove_spans, let, merge_spans
from basketwatch.llm.batches import (
    unique_column_name,
    to_utf8_bytes,
    with_arrow_columns,
)
from basketwatch.llm.ragged import (
    to_list_array,
    sizes_to_bounds,
    byte_view,
    from_byte_view,
    concat_ranges,
    find_marked_runs,
    iter_slices,
)
from basketwatch.llm.scratch import (
    Materializer,
    broadcast_if_small,
    materialize,
    temporary_tables,
)
from basketwatch.llm.suffix_array import mark_repeated_windows

# Bytes of text per suffix array and per task. Building a suffix array takes about 100 times its text size in memory.
BUCKET_BYTES, TASK_BYTES = 512 << 10, 8 << 20

# Anchor length as a fraction of the window length. Shorter anchors are fewer, but match by chance more often.
ANCHOR_LENGTH_RATIO = 0.32

# Anchors are computed in slices small enough for the working arrays to fit in the CPU cache.
_SLICE_BYTES = 48 << 10

# A piece of text is identified by its document and the offset of its first byte in that document.
_POSITION_COLUMNS = ("doc_id", "version", "start")
_PIECE_SCHEMA = "doc_id long, version long, start int, content binary"


def without_repeats(
    documents: DataFrame, length: int = 100, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Add or replace ``removed``, the merged byte spans of repeats in ``text``, and ``kept``, the remaining bytes.

    A repeat is a substring of ``length`` UTF-8 bytes that also starts earlier: in a document with a smaller
    ``doc_id``, or at a smaller offset in the same document. Repeats never span documents. A span boundary may fall
    inside a multi-byte character, so ``kept`` is binary.

    Null texts are treated as empty and null ids sort last. Rows with the same id and text count as one document and
    get the same result; different texts with the same id are ordered by hash. Very long texts are searched in full,
    including for internal repeats. All input rows are preserved, and empty input produces empty output.
    """
    if not 0 < 4 * length <= bucket_bytes <= MAX_BYTES:
        raise ValueError(
            f"A bucket must hold at least four windows and at most {MAX_BYTES} bytes."
        )
    # With this chunk size, each split of an owner forwards at most half its input, however its windows are scattered.
    windows_per_chunk = bucket_bytes // (4 * length)
    pieces = documents.select(
        _document_key().alias("document"),
        F.lit(0).alias("start"),
        to_utf8_bytes("text").alias("content"),
    )
    pieces = pieces.select("document.*", "start", "content")
    anchor_bytes = math.ceil(ANCHOR_LENGTH_RATIO * length)
    pass_results = []
    with temporary_tables(documents.sparkSession) as materialize_temp:
        while not pass_results or not pieces.isEmpty():
            chunks = _split_with_overlap(pieces, length, windows_per_chunk)
            pass_results.append(
                _run_search_pass(
                    chunks, length, anchor_bytes, bucket_bytes, materialize_temp
                )
            )
            pieces, anchor_bytes = (
                pass_results[-1].filter(F.col("content").isNotNull()),
                length,
            )
        repeats = reduce(lambda acc, df: acc.union(df), pass_results).filter(
            F.col("content").isNull()
        )
        merged_spans = merge_spans(F.collect_list(F.struct("start", "end")))
        removals = materialize(
            repeats.groupBy("doc_id", "version").agg(merged_spans.alias("removed"))
        )

    join_key = unique_column_name(documents, "document")
    removals = removals.select(F.struct("doc_id", "version").alias(join_key), "removed")
    removals = broadcast_if_small(removals, 32 * F.size("removed"))
    joined = (
        documents.drop("removed")
        .withColumn(join_key, _document_key())
        .join(removals, join_key, "left")
        .drop(join_key)
    )
    joined = joined.withColumn("removed", F.coalesce("removed", F.array()))
    return joined.withColumn(
        "kept", remove_spans(to_utf8_bytes("text"), F.col("removed"))
    )


def _document_key() -> Column:
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    return F.struct(doc_id.alias("doc_id"), F.xxhash64("text").alias("version"))


def _split_with_overlap(
    pieces: DataFrame, length: int, windows_per_chunk: int
) -> DataFrame:
    """Split pieces into overlapping chunks of at most ``windows_per_chunk`` windows, keyed by ``stretch``."""

    def split_content(content: Column) -> Column:
        def build_chunk(offset: Column) -> Column:
            chunk_content = F.substring(
                content, offset + 1, windows_per_chunk + length - 1
            )
            return F.struct(
                (F.col("start") + offset).alias("start"), chunk_content.alias("content")
            )

        offsets = F.sequence(
            F.lit(0), F.length(content) - length, F.lit(windows_per_chunk)
        )
        return F.when(F.length(content) >= length, F.transform(offsets, build_chunk))

    chunks = pieces.select(
        "doc_id", "version", F.inline(let(F.col("content"), split_content))
    )
    return chunks.withColumn("stretch", F.xxhash64(*_POSITION_COLUMNS))


def _run_search_pass(
    chunks: DataFrame,
    length: int,
    anchor_bytes: int,
    bucket_bytes: int,
    materialize_result: Materializer,
) -> DataFrame:
    """Run one pass, returning repeats (null ``content``) and pieces forwarded by split owners (with ``content``)."""
    spark = chunks.sparkSession
    with temporary_tables(spark) as materialize_temp:
        segments = materialize_temp(
            _find_candidate_segments(chunks, length, anchor_bytes, materialize_temp)
        )
        owner_sizes = materialize_temp(
            segments.groupBy("owner").agg(F.sum("size").alias("load"))
        )
        total_bytes = owner_sizes.select(F.sum("load")).first()[0] or 1
        skewed_owners = owner_sizes.filter(F.col("load") > bucket_bytes)
        salt = F.pmod(
            F.xxhash64(*_POSITION_COLUMNS, "owner"),
            F.ceil(F.col("load") / bucket_bytes),
        )
        owner_bucket = F.pmod(
            F.xxhash64("owner"), F.lit(math.ceil(total_bytes / bucket_bytes))
        )
        is_split = F.col("load").isNotNull()
        bucketed_segments = segments.join(skewed_owners, "owner", "left").select(
            is_split.alias("is_split"),
            F.when(is_split, F.xxhash64("owner", salt))
            .otherwise(owner_bucket)
            .alias("bucket"),
            *_POSITION_COLUMNS,
            "content",
        )
        # Set the partition count explicitly: a bucket takes far more work than its size suggests to Spark.
        num_partitions = max(
            total_bytes // TASK_BYTES, 3 * spark.sparkContext.defaultParallelism
        )
        buckets = bucketed_segments.repartition(
            num_partitions, "is_split", "bucket"
        ).groupBy("is_split", "bucket")
        return materialize_result(
            buckets.applyInArrow(
                lambda bucket: _search_bucket(bucket, length),
                f"{_PIECE_SCHEMA}, end int",
            )
        )


def _find_candidate_segments(
    chunks: DataFrame, length: int, anchor_bytes: int, materialize_routes: Materializer
) -> DataFrame:
    """Find the runs of consecutive windows whose anchors occur more than once and have the same ``owner``."""

    def extract_anchors(contents: pa.Array) -> list[pa.Array]:
        data, bounds = byte_view(contents)
        run_starts, _, anchors = find_anchor_runs(data, bounds, length, anchor_bytes)
        return [to_list_array(anchors, np.searchsorted(run_starts, bounds))]

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for contents in iter_slices(batch["content"], _SLICE_BYTES, len(batch)):
                yield _segment_by_owner(
                    batch.slice(offset, len(contents)), length, anchor_bytes
                )
                offset += len(contents)

    with temporary_tables(chunks.sparkSession) as materialize_temp:
        chunk_anchors = with_arrow_columns(
            chunks,
            F.col("content"),
            extract_anchors,
            "anchors array<long>",
            _SLICE_BYTES,
        )
        occurrences = materialize_temp(chunk_anchors.select("stretch", "anchors"))
        occurrences = occurrences.select(
            "stretch", F.explode("anchors").alias("anchor")
        )
        anchor_counts = occurrences.groupBy("anchor").agg(
            F.min("stretch").alias("owner"), F.count("*").alias("times")
        )
        shared_anchors = occurrences.join(
            materialize_temp(anchor_counts.filter(F.col("times") > 1).drop("times")),
            "anchor",
        )
        routes = materialize_routes(
            shared_anchors.groupBy("stretch").agg(
                F.collect_set(F.struct("anchor", "owner")).alias("routes")
            )
        )
    segments = chunks.join(routes, "stretch").mapInArrow(
        segment_batches, f"{_PIECE_SCHEMA}, size int, owner long"
    )
    # Deduplicate so that a duplicated input row is not reported as a repeat of itself.
    return segments.distinct()


def _segment_by_owner(
    chunks: pa.RecordBatch, length: int, anchor_bytes: int
) -> pa.RecordBatch:
    data, bounds = byte_view(chunks["content"])
    run_starts, run_sizes, anchors = find_anchor_runs(
        data, bounds, length, anchor_bytes
    )
    shared_anchors, owners = (
        field.to_numpy() for field in chunks["routes"].flatten().flatten()
    )
    order = np.argsort(shared_anchors)
    route_indices = order[
        np.searchsorted(shared_anchors, anchors, sorter=order).clip(max=len(order) - 1)
    ]
    is_shared = shared_anchors[route_indices] == anchors
    run_starts, run_ends, owners = (
        run_starts[is_shared],
        (run_starts + run_sizes)[is_shared],
        owners[route_indices[is_shared]],
    )
    continues_segment = np.zeros(len(run_starts) + 1, bool)
    continues_segment[1:-1] = (
        (run_starts[1:] == run_ends[:-1])
        & (owners[1:] == owners[:-1])
        & ~np.isin(run_starts[1:], bounds)
    )
    starts = run_starts[~continues_segment[:-1]]
    ends = run_ends[~continues_segment[1:]] + length - 1
    columns = _to_corpus_positions(chunks, bounds, starts) | {
        "content": _copy_byte_ranges(data, starts, ends)
    }
    return pa.record_batch(
        columns
        | {
            "size": (ends - starts).astype(np.int32),
            "owner": owners[~continues_segment[:-1]],
        }
    )


def _search_bucket(bucket: pa.Table, length: int) -> pa.Table:
    segments = (
        bucket.sort_by([(name, "ascending") for name in _POSITION_COLUMNS])
        .combine_chunks()
        .to_batches()[0]
    )
    data, bounds = byte_view(segments["content"])
    is_window_start = _windows(bounds, length)

    # A segment identical to an earlier one is entirely a repeat, so only the first goes into the suffix array.
    encoded = segments["content"].dictionary_encode()
    first_occurrences = np.unique(encoded.indices.to_numpy(), return_index=True)[1]
    distinct_data, distinct_bounds = byte_view(encoded.dictionary)
    is_repeat = is_window_start.copy()
    is_repeat[concat_ranges(bounds[first_occurrences], np.diff(distinct_bounds))] = (
        mark_repeated_windows(distinct_data, _windows(distinct_bounds, length), length)
    )

    def build_span_table(mask: np.ndarray, with_content: bool) -> pa.Table:
        starts, run_ends = find_marked_runs(mask, bounds)
        ends = run_ends + length - 1
        columns = _to_corpus_positions(segments, bounds, starts)
        content = (
            _copy_byte_ranges(data, starts, ends)
            if with_content
            else pa.nulls(len(starts), pa.binary())
        )
        return pa.table(
            columns
            | {
                "content": content,
                "end": (columns["start"] + ends - starts).astype(np.int32),
            }
        )

    is_unresolved = is_window_start & ~is_repeat & segments["is_split"][0].as_py()
    return pa.concat_tables(
        [build_span_table(is_repeat, False), build_span_table(is_unresolved, True)]
    )


def _windows(bounds: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the start positions whose ``length``-byte window fits within a single piece."""
    return np.arange(bounds[-1]) <= np.repeat(bounds[1:] - length, np.diff(bounds))


def _to_corpus_positions(
    pieces: pa.RecordBatch, bounds: np.ndarray, starts: np.ndarray
) -> dict[str, np.ndarray]:
    """Map offsets in the byte view of ``pieces`` to corpus positions (``doc_id``, ``version``, ``start``)."""
    piece_indices = np.searchsorted(bounds, starts, "right") - 1
    positions = {
        name: pieces[name].to_numpy()[piece_indices] for name in _POSITION_COLUMNS
    }
    return positions | {
        "start": (positions["start"] + starts - bounds[piece_indices]).astype(np.int32)
    }


def _copy_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    return from_byte_view(
        data[concat_ranges(starts, ends - starts)], sizes_to_bounds(ends - starts)
    ).cast(pa.binary())
