"""Build the rows of the document-by-shingle incidence matrix, and multiply two blocks of rows."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from basketwatch.llm.ragged import (
    sizes_to_bounds,
    hash_bytes,
    hash_pairs,
    concat_ranges,
    split_words,
)

ASCII_WHITE_SPACE = b"\t\n\v\f\r "

# Dense multiplication is cheaper for a column that contributes to more than this fraction of the product's cells.
DENSE_COLUMN_THRESHOLD = 1 / 500

# Batch sizes for dense columns and for pairs of sparse entries.
DENSE_COLUMNS, SPARSE_PAIRS = 2048, 1 << 20


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct ``size``-word shingles as sorted 64-bit hashes.

    A text with fewer than ``size`` words has one shingle, or none if it has no words.
    """
    words = split_words(texts, ASCII_WHITE_SPACE)
    encoded = words.values.dictionary_encode()
    word_counts = np.diff(words.bounds)
    word_hashes = hash_bytes(encoded.dictionary.to_numpy(zero_copy_only=False))[
        encoded.indices.to_numpy()
    ]
    # Zero-pad each text so that a short one still fills a complete shingle.
    starts = sizes_to_bounds(word_counts + size)
    padded = np.zeros(starts[-1] + size, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = word_hashes
    hashes = padded[:-size]
    for offset in range(1, size):
        hashes = hash_pairs(hashes, padded[offset : offset - size])
    hashes = hashes.view(np.int64)
    for start, count in zip(
        starts.tolist(), np.maximum(word_counts - size + 1, word_counts > 0).tolist()
    ):
        yield _sorted_unique(hashes[start : start + count])


def intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the number of shingles shared by each pair of a ``left`` set and a ``right`` set.

    Multiplies one incidence matrix by the transpose of the other, accumulating over batches of columns.
    """
    shingles = _sorted_unique(left.flatten().to_numpy())
    left_matrix = _SparseColumns(left, shingles)
    right_matrix = _SparseColumns(right, shingles)
    product = np.zeros((len(left), len(right)), np.int64)
    pair_counts = left_matrix.sizes * right_matrix.sizes
    is_dense = pair_counts > DENSE_COLUMN_THRESHOLD * product.size
    dense_columns = np.flatnonzero(is_dense)
    sparse_columns = np.flatnonzero(~is_dense & (pair_counts > 0))
    for offset in range(0, len(dense_columns), DENSE_COLUMNS):
        columns = dense_columns[offset : offset + DENSE_COLUMNS]
        product += (left_matrix.dense(columns).T @ right_matrix.dense(columns)).astype(
            np.int64
        )
    pair_bounds = sizes_to_bounds(pair_counts[sparse_columns])
    for start, end in pairwise(
        [
            *np.searchsorted(pair_bounds, range(0, pair_bounds[-1], SPARSE_PAIRS)),
            len(sparse_columns),
        ]
    ):
        columns = sparse_columns[start:end]
        entry_columns = np.repeat(columns, left_matrix.sizes[columns])
        cells = np.repeat(
            left_matrix.rows(columns), right_matrix.sizes[entry_columns]
        ) * len(right) + right_matrix.rows(entry_columns)
        product += np.bincount(cells, minlength=product.size).reshape(product.shape)
    return product


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


class _SparseColumns:
    """Selected columns of an incidence matrix in compressed sparse column form (row indices per column)."""

    def __init__(self, sets: pa.ListArray, shingles: np.ndarray):
        entries = sets.flatten().to_numpy()
        order = np.argsort(entries)
        sorted_entries = entries[order]
        self._height = len(sets)
        self._rows = np.repeat(np.arange(len(sets)), np.diff(sets.offsets))[order]
        self._starts = np.searchsorted(sorted_entries, shingles)
        self.sizes = np.searchsorted(sorted_entries, shingles, "right") - self._starts

    def rows(self, columns: np.ndarray) -> np.ndarray:
        return self._rows[concat_ranges(self._starts[columns], self.sizes[columns])]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(columns), self._height), np.float32)
        matrix[
            np.repeat(np.arange(len(columns)), self.sizes[columns]), self.rows(columns)
        ] = 1
        return matrix
