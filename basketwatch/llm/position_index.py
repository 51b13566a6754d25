"""Find words at edit distance one using a bit-sliced position index.

For each position and letter, a bitset records which words have that letter at that position. While a word is scanned
letter by letter, a few bitwise operations track the words that match it exactly so far and those that differ by one
edit, 64 words (one lane) at a time. Insertions and deletions are matched against the adjacent position.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from basketwatch.llm.ragged import sizes_to_bounds, concat_ranges

LANE_BITS = 64

# Number of (word, lane) pairs processed per batch, chosen so that their bitsets stay in the CPU cache.
LANES_AT_ONCE = 1 << 15

_ONE, _ALL = np.uint64(1), ~np.uint64(0)


def find_near_words(
    letters: np.ndarray, bounds: np.ndarray, edit_positions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's number of neighbours at edit distance one in its bucket, and the index of the first.

    The index is the total number of words if there is no neighbour. ``letters`` has one row per word, with letters
    encoded from 1. A word either fills its row or is padded with a single 0, and two full-width words are not
    compared. ``bounds`` partitions the rows into buckets. Two words are neighbours only if their first mismatch is
    within the first ``edit_positions`` positions.
    """
    counts = np.zeros(len(letters), np.int64)
    first_neighbours = np.full(len(letters), len(letters))
    for batch_bounds in _batch_buckets(bounds):
        start, end = batch_bounds[0], batch_bounds[-1]
        word_indices, lanes, neighbours = _compute_neighbour_bitsets(
            letters[start:end], batch_bounds - start, edit_positions
        )
        word_indices, lanes, neighbours = (
            values[neighbours > 0]
            for values in (word_indices + start, lanes, neighbours)
        )
        lowest_bit = np.bitwise_count((neighbours - _ONE) & ~neighbours)
        np.add.at(counts, word_indices, np.bitwise_count(neighbours).astype(np.int64))
        np.minimum.at(
            first_neighbours, word_indices, start + LANE_BITS * lanes + lowest_bit
        )
    return counts, first_neighbours


def _batch_buckets(bounds: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the bounds of each batch of consecutive buckets to index together. Small buckets share lanes."""
    sizes = np.diff(bounds)
    cumulative_cost = sizes_to_bounds(sizes * (sizes // LANE_BITS + 1))
    split_points = np.unique(
        [
            *np.searchsorted(
                cumulative_cost, range(0, cumulative_cost[-1], LANES_AT_ONCE)
            ),
            len(sizes),
        ]
    )
    return (bounds[first : last + 1] for first, last in pairwise(split_points))


def _compute_neighbour_bitsets(
    letters: np.ndarray, bounds: np.ndarray, edit_positions: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair each word with each lane of its bucket, and return the pairs with the word's neighbour bitset per lane."""
    word_indices, lanes, exact = _bucket_lanes(bounds)
    alphabet_size = int(letters.max()) + 1
    width = letters.shape[1]
    by_position = np.vstack([letters.T, np.zeros(len(letters), letters.dtype)])
    substituted, inserted, deleted = (np.zeros_like(exact) for _ in range(3))

    def iter_position_bitsets() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each position's bitsets and, per (word, lane) pair, the index of the bitset for the word's letter."""
        return (
            (
                _build_position_bitsets(column, alphabet_size),
                lanes * alphabet_size + column[word_indices],
            )
            for column in by_position
        )

    for position, ((bitsets, letter_idx), (next_bitsets, next_letter_idx)) in enumerate(
        pairwise(iter_position_bitsets())
    ):
        matching = bitsets[letter_idx]
        first_mismatch = (
            exact & ~matching if position < edit_positions else np.uint64(0)
        )
        substituted = substituted & matching | first_mismatch
        inserted = (inserted | first_mismatch) & next_bitsets[letter_idx]
        deleted = (deleted | first_mismatch) & bitsets[next_letter_idx]
        exact &= matching

    last_letters = by_position[width - 1]
    comparable = np.where(
        last_letters[word_indices] == 0,
        _ALL,
        _build_position_bitsets(last_letters, alphabet_size)[lanes * alphabet_size],
    )
    return word_indices, lanes, (substituted | inserted | deleted) & comparable


def _build_position_bitsets(column: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Build the index slice for one position: a bitset of matching words, ordered by lane and then by letter."""
    lanes, bits = np.divmod(np.arange(len(column)), LANE_BITS)
    bitsets = np.zeros((lanes[-1] + 1) * alphabet_size, np.uint64)
    np.add.at(bitsets, lanes * alphabet_size + column, _ONE << bits.astype(np.uint64))
    return bitsets


def _bucket_lanes(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair each word with each lane its bucket overlaps, and return the pairs with the bucket's bitmask per lane."""
    sizes = np.diff(bounds)
    first = np.repeat(bounds[:-1], sizes)
    last = np.repeat(bounds[1:] - 1, sizes)
    lane_counts = last // LANE_BITS - first // LANE_BITS + 1
    word_indices = np.repeat(np.arange(bounds[-1]), lane_counts)
    lanes = concat_ranges(first // LANE_BITS, lane_counts)
    unused_low_bits = np.maximum(first[word_indices] - LANE_BITS * lanes, 0).astype(
        np.uint64
    )
    unused_high_bits = np.maximum(
        LANE_BITS * (lanes + 1) - 1 - last[word_indices], 0
    ).astype(np.uint64)
    return word_indices, lanes, (_ALL << unused_low_bits) & (_ALL >> unused_high_bits)
