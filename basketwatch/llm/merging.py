"""Byte pair encoding (BPE) merges for pre-tokens, using a linked list of tokens and a min-heap of adjacent pairs.

Merging a pre-token of n bytes takes O(n log n) steps. Pre-tokens of similar length are merged in a vectorized batch,
each with its own heap, so the Python loop runs once per merge step of the batch instead of once per merge per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa

from basketwatch.llm.ragged import sizes_to_bounds, byte_view, concat_ranges

# The heaps for BLOCK_BYTES bytes fit in the CPU cache. Below MIN_BLOCK_WORDS, merging words one at a time is faster.
BLOCK_BYTES, MIN_BLOCK_WORDS = 1 << 16, 32

# Sentinels: the id at a position where no token starts, and the heap entry for a pair that cannot be merged.
_NO_PART, _NO_PAIR = -1, np.iinfo(np.int64).max


class BpeMerger:
    """Vectorized equivalent of :func:`merge_bytes` for batches of pre-tokens that share a vocabulary."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary has a token for every byte.")
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs, self._pair_ranks = np.array(
            [*pairs, (_NO_PAIR, 0)], np.int64
        ).T.copy()

    def merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all ``words`` and the offsets that delimit each word's ids."""
        data, bounds = byte_view(words)
        ids, sizes = self._byte_ids[data], np.diff(bounds)
        for block, width in _group_by_padded_width(sizes):
            if len(block) < MIN_BLOCK_WORDS:
                for start, end in zip(bounds[block], bounds[block + 1]):
                    merged = merge_bytes(data[start:end].tobytes(), self._ranks)
                    ids[start : start + len(merged)], ids[start + len(merged) : end] = (
                        merged,
                        _NO_PART,
                    )
            else:
                source_indices = concat_ranges(bounds[block], sizes[block])
                padded_indices = concat_ranges(
                    width * np.arange(len(block)), sizes[block]
                )
                padded = np.full(len(block) * width, _NO_PART, np.int64)
                padded[padded_indices] = ids[source_indices]
                self._merge_together(padded, len(block))
                ids[source_indices] = padded[padded_indices]
        is_token_start = ids != _NO_PART
        return ids[is_token_start], sizes_to_bounds(is_token_start)[bounds]

    def _merge_together(self, ids: np.ndarray, num_words: int) -> None:
        """Merge ``num_words`` words in place. Each must be padded by at least one element to the same power of two.

        Each word's heap is a tournament tree. The leaves hold the rank and position of the pair starting at each
        byte, and each parent holds the minimum of its two children, so a merge updates only three leaf-to-root paths.
        """

        def build_heap_entries(positions: np.ndarray) -> np.ndarray:
            pairs = ids[positions] << 32 | ids[next_pos[positions]]
            pair_indices = self._pairs.searchsorted(pairs)
            return np.where(
                self._pairs[pair_indices] == pairs,
                self._pair_ranks[pair_indices] << 32 | positions,
                _NO_PAIR,
            )

        all_positions = np.arange(len(ids))
        next_pos = np.roll(all_positions, -1)
        prev_pos = np.roll(all_positions, 1)
        levels = [build_heap_entries(all_positions)]
        while len(roots := levels[-1]) > num_words:
            levels.append(np.minimum(roots[::2], roots[1::2]))
        while len(min_entries := roots[roots != _NO_PAIR]):
            start = min_entries & 0xFFFFFFFF
            middle = next_pos[start]
            end = next_pos[middle]
            ids[start], ids[middle], next_pos[start], prev_pos[end] = (
                min_entries >> 32,
                _NO_PART,
                end,
                start,
            )
            changed = np.concatenate([prev_pos[start], start, middle])
            levels[0][changed] = build_heap_entries(changed)
            for children, parents in pairwise(levels):
                child_min = np.minimum(children[changed], children[changed ^ 1])
                changed >>= 1
                parents[changed] = child_min


def _group_by_padded_width(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Yield blocks of word indices with their padded width, the smallest power of two greater than the word size."""
    exponents = np.frexp(sizes)[1]
    for exponent in np.unique(exponents).tolist():
        word_indices = np.flatnonzero(exponents == exponent)
        words_per_block = max(BLOCK_BYTES >> exponent, 1)
        for start in range(0, len(word_indices), words_per_block):
            yield word_indices[start : start + words_per_block], 1 << exponent


def merge_bytes(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges to ``word``, lowest rank first and leftmost on ties, and return the token ids.

    Tokens are identified by their start offset and form a doubly linked list through ``next_pos`` and ``prev_pos``.
    The heap holds the rank, start and end of each pair. Entries invalidated by an earlier merge are skipped on pop.
    """
    size, get_rank = len(word), ranks.get
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))
    heap = [
        (rank, pos, pos + 2)
        for pos in range(size - 1)
        if (rank := get_rank(word[pos : pos + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_pos[start]
        if middle >= end or next_pos[middle] != end:
            continue
        next_pos[start], next_pos[middle], prev_pos[end] = end, size, start
        if start and (rank := get_rank(word[prev_pos[start] : end])) is not None:
            heappush(heap, (rank, prev_pos[start], end))
        if end < size and (rank := get_rank(word[start : next_pos[end]])) is not None:
            heappush(heap, (rank, start, next_pos[end]))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[word[start : next_pos[start]]])
        start = next_pos[start]
    return ids
