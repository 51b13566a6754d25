"""Select each sliding window's minimum-hash substring as its anchor (Schleimer et al., "Winnowing", 2003).

Identical windows have identical anchors, and adjacent windows usually share one, so a text has few anchors.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from basketwatch.llm.ragged import hash_pairs

# Maximum input size for a single search.
MAX_BYTES = 1 << 24


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the start, window count and anchor hash of each run of windows that share an anchor occurrence.

    A window is ``window_bytes`` bytes within one segment delimited by ``offsets``. Every segment must
    contain at least one window.
    """
    width = min(anchor_bytes, 8)
    ngrams = np.ndarray(
        len(data), "<u8", data.tobytes() + bytes(7), strides=1
    ) & np.uint64((1 << 8 * width) - 1)
    hashes = (
        _widen_rolling_aggregate(ngrams, width, anchor_bytes, hash_pairs)
        if anchor_bytes > width
        else hash_pairs(ngrams, ngrams)
    )
    # Pack the position into the low bits so that a window's minimum key locates its leftmost minimum hash.
    position_mask = np.uint64(MAX_BYTES - 1)
    keys = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    min_keys = _widen_rolling_aggregate(
        keys, 1, window_bytes - anchor_bytes + 1, np.minimum
    )
    is_run_start = np.zeros(len(data), bool)
    is_run_start[1 : len(min_keys)] = min_keys[1:] != min_keys[:-1]
    is_run_start[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    max_run_ends = (
        offsets[np.searchsorted(offsets, run_starts, "right")] - window_bytes + 1
    )
    run_lengths = (
        np.minimum(np.append(run_starts[1:], len(data)), max_run_ends) - run_starts
    )
    run_starts = run_starts[run_lengths > 0]
    run_lengths = run_lengths[run_lengths > 0]
    return (
        run_starts,
        run_lengths,
        hashes[min_keys[run_starts] & position_mask].view(np.int64),
    )


def _widen_rolling_aggregate(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Widen a rolling aggregate from ``width`` to ``target_width`` positions by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values
