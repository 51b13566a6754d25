"""Exact top-k inner product search, using a pivot table to prune candidates without scoring them.

The index is a materialized table of all vectors and their distances to a few dozen pivots. It is never shuffled. Each
size-bounded block of queries is broadcast to all index partitions. A task keeps a running top-k per query across
chunks of rows, so its pruning bounds tighten as the scan proceeds. Each task emits at most k rows per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwatch.llm.pivots import (
    TopK,
    as_matrix,
    choose_pivots,
    pivot_distances,
    update_top_k,
    squared_norms,
    build_pivot_tables,
)
from basketwatch.llm.ragged import to_list_array
from basketwatch.llm.scratch import materialize
from basketwatch.operators.skew import top_n_per_group
from basketwatch.sources.filesystem import Folder, escape_glob

# Per-task memory budget for one block of queries and their top-k candidates.
QUERY_BLOCK_BYTES = 64 << 20

# Approximate size of the index chunk that a task groups into pivot tables at a time.
STRETCH_BYTES = 32 << 20

# Below this limit, summing a few squared norms cannot overflow a double. Finite float32 vectors stay far below it.
_MAX_SQUARED_NORM = 1e300

# Components are integers of arbitrary magnitude. They are computed as doubles, so doubles store them exactly.
_ENTRY_SCHEMA = "id long, vector array<double>, to_pivots array<float>"
_CANDIDATE_SCHEMA = "query long, query_id long, vec_id long, score long"

# Directory layout of a saved index.
_ENTRIES_FOLDER = "entries"
_PIVOTS_FILE = "pivots.json"


class VectorIndex(NamedTuple):
    """An index created by :func:`build_index`, reusable across any number of searches."""

    entries: DataFrame  # columns: ``id``, quantized ``vector`` and ``to_pivots`` (distances to the pivots)
    pivots: np.ndarray
    scale: float


def build_index(
    vectors: DataFrame, scale: float = 1024, pivots: int = 32, pivot_sample: int = 2000
) -> VectorIndex:
    """Index each ``embedding`` by its integer ``vec_id``, quantizing each component x to ``floor(scale * x)``.

    The ``pivots`` are chosen from a sample of ``pivot_sample`` vectors. They affect search speed but never results.
    A row is dropped if its id, its vector or a component is null, if a component is not finite, or if the scaled
    vector's norm is at least 1e150. Vectors with fewer dimensions, including empty ones, are zero-padded. Duplicate
    rows are kept, other columns are ignored, and empty input produces an empty index.
    """
    if pivots < 1 or pivot_sample < 1:
        raise ValueError(
            "An index needs at least one pivot, and a sample to choose it from."
        )
    embeddings_df = _select_embeddings(vectors)
    dim = embeddings_df.select(F.max(F.size("embedding"))).first()[0] or 0
    sample = (
        embeddings_df.orderBy(F.xxhash64("id"))
        .limit(pivot_sample)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    pivot_vectors = choose_pivots(_quantize_embeddings(sample, dim, scale)[0], pivots)
    return VectorIndex(
        materialize(_build_index_entries(embeddings_df, pivot_vectors, scale)),
        pivot_vectors,
        scale,
    )


def extend_index(index: VectorIndex, vectors: DataFrame) -> VectorIndex:
    """Return a new index with ``vectors`` appended, applying the same input rules as :func:`build_index`.

    Pivot distances are computed only for the new rows. Search results match a full rebuild, so ids that already
    exist are not deduplicated. The existing pivots are reused, so pruning weakens as the new vectors drift from
    the original distribution. Empty input is a no-op.
    """
    embeddings_df = _select_embeddings(vectors)
    extra_dims = max(
        (embeddings_df.select(F.max(F.size("embedding"))).first()[0] or 0)
        - index.pivots.shape[1],
        0,
    )
    # Zero-padding both a vector and a pivot preserves the distance between them.
    pivots = np.pad(index.pivots, ((0, 0), (0, extra_dims)))
    padded_entries = index.entries.withColumn(
        "vector", F.concat("vector", F.array_repeat(F.lit(0.0), extra_dims))
    )
    new_entries = materialize(_build_index_entries(embeddings_df, pivots, index.scale))
    return VectorIndex(
        (padded_entries if extra_dims else index.entries).union(new_entries),
        pivots,
        index.scale,
    )


def save_index(index: VectorIndex, folder: str) -> None:
    """Save an index to a new ``folder`` for other sessions. The pivots file is written last as the commit marker."""
    target = Folder(index.entries.sparkSession, folder)
    if target.exists():
        raise FileExistsError(f"There already is a {folder}.")
    index.entries.write.parquet(target.child(_ENTRIES_FOLDER).path)
    metadata = {
        "scale": float(index.scale),
        "shape": index.pivots.shape,
        "pivots": index.pivots.tolist(),
    }
    target.write_json(_PIVOTS_FILE, metadata)


def load_index(spark: SparkSession, folder: str) -> VectorIndex:
    """Lazily load an index written by :func:`save_index`. Raise ``FileNotFoundError`` if it is missing or incomplete."""
    source = Folder(spark, folder)
    if (metadata := source.read_json(_PIVOTS_FILE)) is None:
        raise FileNotFoundError(f"There is no complete index in {folder}.")
    entries = spark.read.schema(_ENTRY_SCHEMA).parquet(
        escape_glob(source.child(_ENTRIES_FOLDER).path)
    )
    return VectorIndex(
        entries, np.reshape(metadata["pivots"], metadata["shape"]), metadata["scale"]
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    skip_own: bool = True,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return up to ``k`` top matches per query by inner product: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries follow the same input rules as :func:`build_index`. Ranks start at 1, with ties broken by ascending
    ``vec_id``. ``skip_own`` excludes all index rows with the query's id. Queries with duplicate ids are searched
    independently. Scores that overflow 64 bits are clamped to +/-(2**63 - 1). The result is empty if the queries or
    the index are empty. The index is scanned once per ``block_bytes`` of queries.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    query_df = _build_index_entries(
        _select_embeddings(queries), index.pivots, index.scale
    )
    query_df = materialize(
        query_df.withColumn("query", F.monotonically_increasing_id())
    )
    num_blocks = (
        math.ceil(query_df.count() * _estimate_query_bytes(index, k) / block_bytes) or 1
    )
    block_id = F.pmod(F.xxhash64("query"), F.lit(num_blocks))
    results = (
        _search_query_block(
            index, query_df.filter(block_id == i).toArrow(), k, skip_own
        )
        for i in range(num_blocks)
    )
    return reduce(DataFrame.union, results)


def _estimate_query_bytes(index: VectorIndex, k: int) -> int:
    """Estimate memory per query: components, pivot distances, candidate ids and scores, and object overhead."""
    return 12 * sum(index.pivots.shape) + 16 * k + 400


def _select_embeddings(vectors: DataFrame) -> DataFrame:
    return vectors.select(
        F.col("vec_id").cast("long").alias("id"), "embedding"
    ).dropna()


def _quantize_embeddings(
    embeddings: pa.Array, dim: int, scale: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the valid embeddings quantized to integers, and a boolean mask of the valid input rows."""
    with np.errstate(over="ignore", invalid="ignore"):
        vectors = np.floor(scale * as_matrix(embeddings, dim))
        valid_mask = squared_norms(vectors) < _MAX_SQUARED_NORM
    # Truncation is safe: query components beyond the index dimension would only be multiplied by zero.
    return vectors[valid_mask, :dim], valid_mask


def _build_index_entries(
    embeddings_df: DataFrame, pivots: np.ndarray, scale: float
) -> DataFrame:
    def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
        return to_list_array(
            matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1)
        )

    def build_entry_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, valid_mask = _quantize_embeddings(
                batch["embedding"], pivots.shape[1], scale
            )
            list_arrays = matrix_to_list_array(vectors), matrix_to_list_array(
                pivot_distances(vectors, pivots)
            )
            yield pa.record_batch(
                [batch["id"].filter(valid_mask), *list_arrays],
                names=["id", "vector", "to_pivots"],
            )

    return embeddings_df.mapInArrow(build_entry_batches, _ENTRY_SCHEMA)


def _search_query_block(
    index: VectorIndex, query_block: pa.Table, k: int, skip_own: bool
) -> DataFrame:
    """Search one block of queries. Results are materialized so that executors hold only one block at a time."""
    shape = index.pivots.shape
    broadcast_queries = index.entries.sparkSession.sparkContext.broadcast(query_block)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, to_pivots = _unpack_entries(broadcast_queries.value, shape)
        top_ks = [TopK()] * len(ids)
        excluded_ids = ids if skip_own else [None] * len(ids)
        for chunk in _coalesce_batches(batches):
            update_top_k(
                build_pivot_tables(*_unpack_entries(chunk, shape)),
                top_ks,
                vectors,
                to_pivots,
                k,
                excluded_ids,
            )
        if top_ks:
            query_idx = np.repeat(
                np.arange(len(ids)), [len(top_k.ids) for top_k in top_ks]
            )
            columns = [
                broadcast_queries.value["query"].to_numpy()[query_idx],
                ids[query_idx],
                *map(np.concatenate, zip(*top_ks)),
            ]
            yield pa.record_batch(
                columns, names=["query", "query_id", "vec_id", "score"]
            )

    candidates = index.entries.mapInArrow(search_partition, _CANDIDATE_SCHEMA)
    ranked = top_n_per_group(candidates, ["query"], [F.desc("score"), "vec_id"], k)
    results = materialize(ranked.select("query_id", "rank", "vec_id", "score"))
    broadcast_queries.destroy()
    return results


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= STRETCH_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _unpack_entries(
    entries: pa.Table, shape: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ids, vectors and pivot distances as NumPy arrays, given the pivot matrix's ``shape``."""

    def column_to_matrix(name: str, width: int) -> np.ndarray:
        return pc.list_flatten(entries[name]).to_numpy().reshape(len(entries), width)

    return (
        entries["id"].to_numpy(),
        column_to_matrix("vector", shape[1]),
        column_to_matrix("to_pivots", shape[0]),
    )
