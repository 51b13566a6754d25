"""Ragged arrays: texts stored as one NumPy array plus boundary offsets, so tasks loop over batches instead of words."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

_ASCII_LOWER_CASE = bytes(range(256)).lower()


def iter_slices(texts: pa.Array, max_bytes: int, max_rows: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of ``texts`` within both limits. A text over ``max_bytes`` gets its own slice."""
    _, bounds = byte_view(texts)
    start = 0
    while start < len(texts):
        rows_within_limit = (
            int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1 - start
        )
        count = min(max(rows_within_limit, 1), max_rows)
        yield texts.slice(start, count)
        start += count


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the boundary offsets of the texts within them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_byte_view(data: np.ndarray | bytes, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array by splitting ``data`` at ``bounds``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def sizes_to_bounds(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert sizes to boundary offsets: the start of each item, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def find_marked_runs(
    mask: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values in ``mask``, split at ``bounds``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[bounds] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``bounds``."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def hash_bytes(values: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each value."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def hash_pairs(first: np.ndarray, second: np.ndarray | np.uint64) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of unsigned 64-bit values, using the SplitMix64 multipliers."""
    mixed = first * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(31)
    mixed += second
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(29)
    return mixed


class Words(NamedTuple):
    """The words of a batch of texts, in order, with ASCII letters lowercased."""

    values: pa.Array
    bounds: np.ndarray  # boundary offsets of each text's words in ``values``
    starts: np.ndarray  # start offset of each word in the texts' byte view
    ends: np.ndarray


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Split ``texts`` into words, the maximal runs of bytes that are not ASCII ``separators``."""
    data, bounds = byte_view(texts)
    content = data.tobytes()
    in_word = np.frombuffer(
        content.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    starts, ends = find_marked_runs(in_word, bounds)
    values = from_byte_view(
        content.translate(_ASCII_LOWER_CASE, separators), sizes_to_bounds(ends - starts)
    )
    return Words(values, np.searchsorted(starts, bounds), starts, ends)
