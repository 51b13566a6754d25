"""Minimal perfect hashing for byte strings (Limasset et al., "Fast and scalable minimal perfect hashing", 2017)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from basketwatch.llm.ragged import hash_bytes, hash_pairs


class PerfectHash:
    """Maps n distinct keys to the slots 0 to n - 1 without collisions.

    Each level is a table with twice as many buckets as there are remaining keys. Keys that do not collide are placed
    at that level, and the rest move on to the next. A key's slot is the number of occupied buckets before its own.
    """

    def __init__(self, keys: Sequence[bytes]):
        remaining = hash_bytes(keys)
        if len(np.unique(remaining)) < len(keys):
            raise ValueError("The keys of a perfect hash must be distinct.")
        self._levels: list[np.ndarray] = []
        while len(remaining):
            buckets = self._cells(remaining, len(self._levels), 2 * len(remaining))
            is_singleton = np.bincount(buckets, minlength=2 * len(remaining)) == 1
            slots = (
                len(keys) - len(remaining) + np.cumsum(is_singleton, dtype=np.int32) - 1
            )
            self._levels.append(np.where(is_singleton, slots, -1))
            remaining = remaining[~is_singleton[buckets]]

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return each key's slot. Unknown keys get an arbitrary slot, so callers must check the key stored there."""
        hashes = hash_bytes(keys)
        result = np.zeros(len(keys), np.int32)
        unresolved = np.arange(len(keys))
        for level, table in enumerate(self._levels):
            slots = table[self._cells(hashes[unresolved], level, len(table))]
            result[unresolved] = np.maximum(slots, 0)
            unresolved = unresolved[slots < 0]
        return result

    @staticmethod
    def _cells(hashes: np.ndarray, level: int, num_buckets: int) -> np.ndarray:
        return (hash_pairs(hashes, np.uint64(level)) % np.uint64(num_buckets)).astype(
            np.int64
        )
