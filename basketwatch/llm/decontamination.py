"""Detect benchmark contamination by streaming training documents through a suffix automaton of the benchmark items.

Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased, so matching ignores ASCII case and
punctuation. A match must be at least ``window`` words long or cover a whole item.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from basketwatch.llm.arrays import remove_spans, merge_spans, total_length
from basketwatch.llm.batches import (
    BATCH_BYTES,
    unique_column_name,
    to_utf8_bytes,
    with_arrow_columns,
)
from basketwatch.llm.item_routing import ItemRouter
from basketwatch.llm.ragged import (
    Words,
    byte_view,
    find_marked_runs,
    iter_slices,
    split_words,
)
from basketwatch.llm.scratch import broadcast_if_small, materialize, temporary_tables
from basketwatch.llm.suffix_automaton import SuffixAutomaton

SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Target bytes of benchmark text per automaton.
AUTOMATON_BYTES = 4 << 20

# Target bytes of document text that a task matches against one automaton when the benchmark is partitioned.
ROUTED_BYTES = 32 << 20

_SPANS_SCHEMA = "array<struct<start int, end int>>"
_MATCH_RESULT_SCHEMA = f"struct<n_words long, words {_SPANS_SCHEMA}, bytes {_SPANS_SCHEMA}, item_ids array<string>, longest_match long>"


def with_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Match each ``text`` against the ``benchmark`` (``item_id``, ``text``), and add or replace these columns.

    ``n_words`` and ``n_hit``: the total word count, and the number of words inside a match.
    ``longest_match``: the length of the longest word sequence shared with an item that ends in a match.
    ``item_ids``: the distinct, sorted ids of the matched items, as strings. Items with a null id match but are not listed.
    ``hit_spans``: the ``start`` and ``end`` UTF-8 byte offsets of the matches, merged and sorted.

    A null text has no words, long texts are not truncated, and an item without words matches nothing. All rows are
    preserved, including duplicates, and empty input produces empty output.

    A benchmark of up to ``automaton_bytes`` becomes a single automaton that is sent to every task, so the documents
    are scanned once with no shuffle. A larger one is hash-partitioned into parts of about that size, and candidate
    texts are routed to the tasks that build each part's automaton. This gives the same result in three scans,
    regardless of the number of parts.
    """
    name = unique_column_name(documents, "found")
    found = F.col(name)
    output_columns = {
        "n_words": found.n_words,
        "n_hit": total_length(found.words),
        "longest_match": found.longest_match,
        "item_ids": F.sort_array(found.item_ids),
        "hit_spans": found.bytes,
    }
    return (
        _build_search_fn(benchmark, window, automaton_bytes)(documents, name)
        .withColumns(output_columns)
        .drop(name)
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_coverage: float = 0.5,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Remove matched spans from ``text``, and drop documents whose fraction of matched words exceeds ``max_coverage``.

    Removing a span makes the words on either side adjacent, which can create a new match. Edited texts are therefore
    searched again and dropped if they match, so the result contains no matches. Clean, empty and null texts and all
    other columns are unchanged, and duplicate rows are treated identically. Only the edited documents are
    materialized, at the cost of a second pass over the input.
    """
    if not 0 <= max_coverage <= 1:
        raise ValueError("max_coverage is a share of a document's words, from 0 to 1.")
    name = unique_column_name(documents, "found")
    found = F.col(name)
    is_clean = F.size(found.words) == 0
    search = _build_search_fn(benchmark, window, automaton_bytes)
    searched = search(documents, name)
    to_edit = searched.where(
        ~is_clean & (total_length(found.words) <= max_coverage * found.n_words)
    )
    edited = materialize(
        to_edit.withColumn(
            "text", remove_spans(to_utf8_bytes("text"), found.bytes).cast("string")
        ).drop(name)
    )
    return searched.union(search(edited, name)).where(is_clean).drop(name)


def _build_search_fn(
    benchmark: DataFrame, window: int, part_bytes: int
) -> Callable[[DataFrame, str], DataFrame]:
    """Return a function that adds match results to documents under the given column name."""
    if window < 1:
        raise ValueError("A window needs at least one word.")
    items = benchmark.select(
        F.col("item_id").cast("string"), to_utf8_bytes("text").alias("text")
    ).distinct()
    total_bytes = items.select(
        F.sum(F.length("text") + F.length(to_utf8_bytes("item_id")))
    ).first()[0]
    num_parts = math.ceil((total_bytes or 1) / part_bytes)
    if num_parts == 1:
        matcher = _Matcher(items.toArrow(), window)
        return lambda documents, name: _apply_matcher(documents, matcher, name)

    items = materialize(
        items.withColumn(
            "part", F.pmod(F.xxhash64("item_id", "text"), F.lit(num_parts))
        )
    )
    router = ItemRouter(items, window, SEPARATORS)
    word_counter = _Matcher(items.limit(0).toArrow(), window)

    def search(documents: DataFrame, name: str) -> DataFrame:
        digest = F.sha2(to_utf8_bytes("text"), 256)
        routed_col = unique_column_name(documents, f"{name}_more")
        texts = documents.select(
            digest.alias("digest"), to_utf8_bytes("text").alias("text")
        )
        matches = _find_routed_matches(texts, items, router, window).select(
            F.struct("digest", "found").alias(routed_col)
        )
        matches = broadcast_if_small(matches, 2 * F.length(F.to_json(routed_col)))
        joined = _apply_matcher(documents, word_counter, name).join(
            matches, digest == F.col(routed_col).digest, "left"
        )
        return joined.withColumn(name, F.coalesce(F.col(routed_col).found, name)).drop(
            routed_col
        )

    return search


def _apply_matcher(documents: DataFrame, matcher: _Matcher, name: str) -> DataFrame:
    return with_arrow_columns(
        documents,
        to_utf8_bytes("text"),
        matcher,
        f"{name} {_MATCH_RESULT_SCHEMA}",
        BATCH_BYTES,
    )


def _find_routed_matches(
    texts: DataFrame, items: DataFrame, router: ItemRouter, window: int
) -> DataFrame:
    """Return ``found``, merged over all parts, for each distinct candidate text. Skewed parts are salted across tasks."""
    arrow_type = to_arrow_type(DataType.fromDDL(_MATCH_RESULT_SCHEMA))

    def search(part_items: pa.Table, part_texts: pa.Table) -> pa.Table:
        matcher = _Matcher(part_items, window)
        batches = iter_slices(part_texts["text"].combine_chunks(), BATCH_BYTES, 10_000)
        results = pa.chunked_array(
            [pa.array(matcher(batch)[0], arrow_type) for batch in batches], arrow_type
        )
        return pa.table({"digest": part_texts["digest"], "found": results})

    with temporary_tables(texts.sparkSession) as store:
        routes = store(router.routes(texts))
        candidates = store(
            texts.join(broadcast_if_small(routes), "digest", "semi").dropDuplicates(
                ["digest"]
            )
        )
        routed_texts = candidates.join(routes, "digest")
        salt_counts = routed_texts.groupBy("part").agg(
            F.ceil(F.sum(F.length("text")) / ROUTED_BYTES).alias("shares")
        )
        salt_counts, num_salts = store(salt_counts), F.col("shares")
        salted_items = items.join(salt_counts, "part").withColumn(
            "share", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        salted_texts = routed_texts.join(salt_counts, "part").withColumn(
            "share", F.pmod(F.xxhash64("digest"), num_salts)
        )
        cogrouped = (
            salted_items.drop("shares")
            .groupBy("part", "share")
            .cogroup(salted_texts.drop("shares").groupBy("part", "share"))
        )
        part_results = cogrouped.applyInArrow(
            search, f"digest string, found {_MATCH_RESULT_SCHEMA}"
        )
        return materialize(
            part_results.groupBy("digest").agg(
                _merge_match_results(F.col("found")).alias("found")
            )
        )


def _merge_match_results(found: Column) -> Column:
    """Aggregate one text's match results across benchmark parts."""

    def collect_field(field: str) -> Column:
        return F.flatten(F.collect_set(found[field]))

    return F.struct(
        F.max(found.n_words).alias("n_words"),
        merge_spans(collect_field("words")).alias("words"),
        merge_spans(collect_field("bytes")).alias("bytes"),
        F.array_distinct(collect_field("item_ids")).alias("item_ids"),
        F.max(found.longest_match).alias("longest_match"),
    )


class _Matcher:
    """A suffix automaton over benchmark items, with the vocabulary that maps words to integer ids."""

    def __init__(self, items: pa.Table, window: int):
        words = split_words(items["text"].combine_chunks(), SEPARATORS)
        encoded = words.values.dictionary_encode()
        item_lengths = np.diff(words.bounds)
        word_ids_by_item = [
            word_ids.tolist()
            for word_ids in np.split(encoded.indices.to_numpy(), words.bounds[1:-1])
        ]
        self._item_ids = items["item_id"].to_pylist()
        self._vocabulary = encoded.dictionary
        self._automaton = SuffixAutomaton(word_ids_by_item, window)
        self._shortest = item_lengths[item_lengths > 0].min(initial=window)

    def __call__(self, texts: pa.Array) -> list[list[dict]]:
        words = split_words(texts, SEPARATORS)
        word_ids = pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()
        matches = defaultdict(list)
        for text_idx, run_start, run_end in self._known_runs(
            word_ids >= 0, words.bounds
        ):
            for start, end, target, match_length in self._automaton.matches(
                word_ids[run_start:run_end].tolist()
            ):
                matches[text_idx].append(
                    (run_start + start, run_start + end, target, match_length)
                )
        text_starts = byte_view(texts)[1]
        return [
            [
                self._findings(
                    matches.get(text_idx, ()), words, text_idx, text_starts[text_idx]
                )
                for text_idx in range(len(texts))
            ]
        ]

    def _known_runs(
        self, in_vocabulary: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return the text index, start and end of each run of in-vocabulary words long enough to contain a match.

        An out-of-vocabulary word resets the automaton to its root, so the runs are independent.
        """
        starts, ends = find_marked_runs(in_vocabulary, bounds)
        is_long_enough = ends - starts >= self._shortest
        starts = starts[is_long_enough]
        ends = ends[is_long_enough]
        return zip(
            (np.searchsorted(bounds, starts, "right") - 1).tolist(),
            starts.tolist(),
            ends.tolist(),
        )

    def _findings(
        self,
        matches: list[tuple[int, int, int, int]],
        words: Words,
        text: int,
        text_start: int,
    ) -> dict:
        first_word = words.bounds[text]
        spans: list[tuple[int, int]] = []
        for start, end, _, _ in matches:
            while spans and spans[-1][1] > start:
                start = min(start, spans.pop()[0])
            spans.append((start, end))
        matched_items = {
            item
            for target in {match[2] for match in matches}
            for item in self._automaton.items_at(target)
        }
        return {
            "n_words": words.bounds[text + 1] - first_word,
            "words": [(start - first_word, end - first_word) for start, end in spans],
            "bytes": [
                (words.starts[start] - text_start, words.ends[end - 1] - text_start)
                for start, end in spans
            ],
            "item_ids": list({self._item_ids[item] for item in matched_items} - {None}),
            "longest_match": max((match[3] for match in matches), default=0),
        }
