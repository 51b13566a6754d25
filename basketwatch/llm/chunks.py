"""Split texts into independently tokenizable chunks, so that each distinct chunk is processed only once.

A chunk is a run of whitespace plus the text up to the next run. Pre-tokens never cross chunk boundaries.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Generic, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa

from basketwatch.llm.ragged import byte_view, from_byte_view

# Per-task memory budget for the chunk cache, and Python's per-entry overhead on top of the payload.
MEMO_BYTES, ENTRY_BYTES = 96 << 20, 150

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_PENULTIMATE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

Value = TypeVar("Value")


class Chunks(NamedTuple):
    distinct: list[bytes]
    indices: np.ndarray  # index into ``distinct`` for every chunk, in order
    bounds: np.ndarray  # offsets of each text's chunks in ``indices``


def split_chunks(texts: pa.Array) -> Chunks:
    """Split UTF-8 texts before each ASCII whitespace character that is known to follow a non-whitespace one."""
    data, offsets = byte_view(texts)
    is_space = (data == 0x20) | (data - np.uint8(0x09) < 5)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[
        after_multibyte[
            np.isin(data[after_multibyte - 2], _UNICODE_SPACE_PENULTIMATE_BYTES)
        ]
    ] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = from_byte_view(data, boundaries).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return Chunks(
        distinct, encoded.indices.to_numpy(), np.searchsorted(boundaries, offsets)
    )


class BatchCache(Generic[Value]):
    """Memoizes a batch function over byte strings, clearing the cache once it exceeds its memory budget."""

    def __init__(self, compute: Callable[[list[bytes]], list[Value]]):
        self._compute = compute
        self._known: dict[bytes, Value] = {}
        self._size = 0

    def __call__(self, keys: list[bytes]) -> list[Value]:
        if self._size > MEMO_BYTES:
            self._known, self._size = {}, 0
        cache = self._known
        if missing_keys := [key for key in keys if key not in cache]:
            cache.update(zip(missing_keys, self._compute(missing_keys)))
            self._size += ENTRY_BYTES * len(missing_keys) + 3 * sum(
                map(len, missing_keys)
            )
        return [cache[key] for key in keys]
