"""Route each text to the parts of a large benchmark that it may match.

A text can match an item only if it contains one of the item's windows (word n-grams). The text's n-gram hashes are
therefore joined with the window hashes, after a size-capped Bloom filter has discarded most of them. A hash collision
only costs an extra comparison, because the automaton verifies every match.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwatch.llm.batches import with_arrow_columns
from basketwatch.llm.ragged import (
    Words,
    to_list_array,
    hash_bytes,
    hash_pairs,
    split_words,
)
from basketwatch.llm.scratch import materialize

# Bloom filter size: bits per window, and the cap in 64-bit words (64 MB).
SIEVE_BITS_PER_WINDOW = 256
MAX_SIEVE_WORDS = 8 << 20


class ItemRouter:
    """An index of the window hashes of ``items``, which must have a binary ``text`` column and a ``part`` column."""

    def __init__(self, items: DataFrame, window: int, separators: bytes):
        def hash_item_windows(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
            words = split_words(texts, separators)
            window_sizes = np.minimum(np.diff(words.bounds), window)
            text_indices, ngram_sizes, hashes = _hash_ngrams(words, set(window_sizes))
            return window_sizes, _group_hashes_by_text(
                text_indices,
                hashes,
                ngram_sizes == window_sizes[text_indices],
                len(texts),
            )

        hashed = with_arrow_columns(
            items, F.col("text"), hash_item_windows, "size long, hashes array<long>"
        )
        self._windows = materialize(
            hashed.select("part", "size", F.explode("hashes").alias("hash")).distinct()
        )
        num_windows, sizes = self._windows.select(
            F.count("*"), F.collect_set("size")
        ).first()
        self._sizes = set(sizes)
        self._separators = separators
        self._sieve = _sieve(
            self._windows,
            min(1 + num_windows * SIEVE_BITS_PER_WINDOW // 64, MAX_SIEVE_WORDS),
        )

    def routes(self, texts: DataFrame) -> DataFrame:
        """Return the distinct (``digest``, ``part``) pairs where the text may match an item in that part."""
        bloom_filter = self._sieve
        sizes = self._sizes
        separators = self._separators

        def prefilter_ngrams(batch: pa.Array) -> list[pa.Array]:
            text_indices, _, hashes = _hash_ngrams(
                split_words(batch, separators), sizes
            )
            filter_bits = (
                bloom_filter[(hashes >> 6) % len(bloom_filter)] >> (hashes & 63) & 1
            )
            return [
                _group_hashes_by_text(
                    text_indices, hashes, filter_bits == 1, len(batch)
                )
            ]

        prefiltered = with_arrow_columns(
            texts, F.col("text"), prefilter_ngrams, "hashes array<long>"
        )
        ngrams = prefiltered.select(
            "digest", F.explode(F.array_distinct("hashes")).alias("hash")
        )
        return ngrams.join(self._windows, "hash").select("digest", "part").distinct()


def _sieve(windows: DataFrame, num_words: int) -> np.ndarray:
    """Build a Bloom filter of ``num_words`` 64-bit words, setting one bit per window hash."""
    word_index = F.pmod(F.shiftright("hash", 6), F.lit(num_words)).alias("word")
    nonzero_words = (
        windows.groupBy(word_index)
        .agg(F.expr("bit_or(shiftleft(1L, int(hash & 63))) AS bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(num_words, np.int64)
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter


def _hash_ngrams(words: Words, sizes: set[int]) -> np.ndarray:
    """Return three rows holding the text index, size and hash of every word n-gram whose size is in ``sizes``."""
    encoded = words.values.dictionary_encode()
    word_hashes = hash_bytes(encoded.dictionary.to_numpy(zero_copy_only=False))[
        encoded.indices.to_numpy()
    ]
    text_indices = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    remaining_words = words.bounds[text_indices + 1] - np.arange(len(text_indices))
    hashes = word_hashes
    ngrams = [np.empty((3, 0), np.int64)]
    for size in range(1, max(sizes, default=0) + 1):
        if size in sizes:
            starts = np.flatnonzero(remaining_words >= size)
            ngrams.append(
                [
                    text_indices[starts],
                    np.full(len(starts), size),
                    hashes[starts].view(np.int64),
                ]
            )
        hashes = hash_pairs(hashes[:-1], word_hashes[size:])
    return np.hstack(ngrams)


def _group_hashes_by_text(
    text_indices: np.ndarray, hashes: np.ndarray, mask: np.ndarray, num_texts: int
) -> pa.Array:
    text_indices = text_indices[mask]
    hashes = hashes[mask]
    order = np.argsort(text_indices, kind="stable")
    return to_list_array(
        hashes[order], np.searchsorted(text_indices[order], np.arange(num_texts + 1))
    )
