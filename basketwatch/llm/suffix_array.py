"""Vectorised suffix array construction with the DC3 algorithm (Kärkkäinen and Sanders, 2003)."""

from __future__ import annotations

import numpy as np

# Number of prefixes copied per comparison batch.
_COMPARISON_BATCH_SIZE = 1 << 14


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order. ``symbols`` must be non-negative."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    text = np.zeros(size + 3, np.int64)
    text[:size] = symbols
    text[:size] += 1

    # Sample positions 1 and 2 modulo 3. The first half must end in a padded triple, which may require including
    # the empty suffix; otherwise comparing suffixes of the rank array could run over into the second half.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    order, ranks = _sort_and_rank(
        _pairs(_pairs(text[sample], text[sample + 1]), text[sample + 2])
    )
    if ranks.max() + 1 < len(sample):
        order = suffix_array(ranks)
    sample = sample[order]
    return _merge_non_sample_suffixes(text, sample[sample < size])


def _merge_non_sample_suffixes(text: np.ndarray, sample: np.ndarray) -> np.ndarray:
    """Sort the suffixes at positions 0 modulo 3 and merge them into the sorted ``sample``.

    Advancing positions 0 and 1 (modulo 3) by one, or 0 and 2 by two, puts both suffixes in the sample. Every
    comparison therefore needs only one or two symbols and a known rank.
    """
    size = len(text) - 3
    rank = np.zeros(size + 2, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)
    one_step_keys = _pairs(text[:size], rank[1:-1])
    two_step_keys = _pairs(_pairs(text[:size], text[1:-2]), rank[2:])
    non_sample = 3 * np.argsort(one_step_keys[::3])
    is_mod1 = sample % 3 == 1
    positions = np.arange(len(non_sample))
    positions += np.searchsorted(
        one_step_keys[sample[is_mod1]], one_step_keys[non_sample]
    )
    positions += np.searchsorted(
        two_step_keys[sample[~is_mod1]], two_step_keys[non_sample]
    )
    merged = np.empty(size, np.int64)
    is_sampled = np.ones(size, bool)
    merged[positions], is_sampled[positions] = non_sample, False
    merged[is_sampled] = sample
    return merged


def _pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Encode each pair as a single integer key that preserves lexicographic order."""
    base = int(second.max()) + 1
    if (int(first.max()) + 1) * base >= 1 << 63:
        first = _sort_and_rank(first)[1]
    return first * base + second


def _sort_and_rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``keys`` and the zero-based dense rank of each key."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    ranks = np.zeros(len(keys), np.int64)
    ranks[order[1:]] = np.cumsum(sorted_keys[1:] != sorted_keys[:-1])
    return order, ranks


def mark_repeated_windows(
    data: np.ndarray, is_window_start: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the ``length``-byte windows in ``is_window_start`` that duplicate an earlier window.

    Equal windows are adjacent in the suffix array, so each is only compared with its predecessor.
    """
    order = suffix_array(data)
    order = order[is_window_start[order]]
    windows = np.ndarray(
        len(data) - length + 1, f"S{length}", np.ascontiguousarray(data), strides=1
    )
    is_group_start = np.ones(len(order), bool)
    for offset in range(1, len(order), _COMPARISON_BATCH_SIZE):
        batch = windows[order[offset - 1 : offset + _COMPARISON_BATCH_SIZE]]
        is_group_start[offset : offset + _COMPARISON_BATCH_SIZE] = (
            batch[1:] != batch[:-1]
        )
    is_duplicate = is_window_start.copy()
    is_duplicate[np.minimum.reduceat(order, np.flatnonzero(is_group_start))] = False
    return is_duplicate
