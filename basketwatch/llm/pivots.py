"""Pivot tables for blocks of integer vectors, with pivot-based pruned search (Micó, Oncina and Vidal, 1994).

By the triangle inequality, the distance between two vectors is at least the difference of their distances to any pivot.
Since ``2 q·x = |q|² + |x|² - |q - x|²``, the largest such difference also gives an upper bound on their inner product.

Computing a bound costs nearly as much as the inner product it may avoid. Nearby vectors are therefore grouped into a
table, bounded as a whole by its range of distances to each pivot. For clustered vectors, most tables are never scanned.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Distances are rounded, so lower bounds are relaxed by this fraction of the lengths involved. This far exceeds the
# possible rounding error and costs only a few extra evaluations.
ROUNDING_TOLERANCE = 1e-5

# Integer multiplication and addition are exact up to these magnitudes in doubles and 64-bit integers, respectively.
EXACT_IN_DOUBLES = 2.0**52
EXACT_IN_LONGS = 2.0**62

MAX_SCORE = 2**63 - 1

# Candidates are evaluated in batches that start at this size and grow by a factor of four.
INITIAL_BATCH_SIZE = 32

# Maximum vectors per table. Smaller tables have tighter bounds, but each table scan adds call overhead.
TABLE_ROWS = 2048


class TopK(NamedTuple):
    """A query's current top candidates, ordered by descending score and then ascending id."""

    ids: np.ndarray = np.empty(0, np.int64)
    scores: np.ndarray = np.empty(0, np.int64)

    def floor(self, k: int) -> float:
        """Return the minimum score a candidate needs to enter the top ``k``."""
        return self.scores[-1] if len(self.scores) == k else -np.inf

    def offered(self, ids: np.ndarray, scores: np.ndarray, k: int) -> TopK:
        """Merge in new candidates and return the top ``k``."""
        meets_threshold = scores >= self.floor(k)
        if not meets_threshold.any():
            return self
        ids = np.concatenate([self.ids, ids[meets_threshold]])
        scores = np.concatenate([self.scores, scores[meets_threshold]])
        top_indices = np.lexsort((ids, -scores))[:k]
        return TopK(ids[top_indices], scores[top_indices])


class PivotTable:
    """Vectors with their ids and pivot distances. ``evaluated`` counts the inner products computed."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivot_dists: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self._by_pivot = np.ascontiguousarray(pivot_dists.T)
        self._squares = squared_norms(vectors)
        self._longest = np.sqrt(self._squares.max(initial=0))
        self._allowance = _allowance(self._squares, pivot_dists)
        self.evaluated = 0

    def score_bounds(self, query: np.ndarray, pivot_dists: np.ndarray) -> np.ndarray:
        """Return an upper bound on each vector's inner product with ``query``."""
        differences = self._by_pivot - pivot_dists[:, None]
        query_sq_norm = query @ query
        tolerance = self._allowance + _allowance(query_sq_norm, pivot_dists)
        min_distance = np.abs(differences, out=differences).max(axis=0, initial=0)
        return _score_upper_bound(
            query_sq_norm + self._squares, min_distance, tolerance
        )

    def ceilings(self, queries: np.ndarray, pivot_dists: np.ndarray) -> np.ndarray:
        """Return a table-wide upper bound on :meth:`score_bounds` for each of the ``queries``."""
        range_gaps = np.maximum(
            self._by_pivot.min(axis=1) - pivot_dists,
            pivot_dists - self._by_pivot.max(axis=1),
        )
        query_sq_norms = squared_norms(queries)
        tolerance = self._allowance.max() + _allowance(query_sq_norms, pivot_dists)
        return _score_upper_bound(
            query_sq_norms + self._squares.max(),
            range_gaps.max(axis=1, initial=0),
            tolerance,
        )

    def improve(
        self,
        top_k: TopK,
        query: np.ndarray,
        pivot_dists: np.ndarray,
        k: int,
        excluded_id: int | None,
    ) -> TopK:
        """Return the updated ``top_k``, scoring vectors by descending upper bound until the rest can be pruned."""
        bounds = self.score_bounds(query, pivot_dists)
        candidates = np.flatnonzero(
            (bounds >= top_k.floor(k)) & (self._ids != excluded_id)
        )
        pending = candidates[np.argsort(-bounds[candidates])]
        batch_size = INITIAL_BATCH_SIZE
        max_magnitude = self._longest * np.sqrt(query @ query)
        while len(pending) and bounds[pending[0]] >= top_k.floor(k):
            rows = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            rows = rows[bounds[rows] >= top_k.floor(k)]
            top_k = top_k.offered(
                self._ids[rows],
                _exact_inner_products(
                    self._vectors.take(rows, axis=0), query, max_magnitude
                ),
                k,
            )
            self.evaluated += len(rows)
        return top_k


def build_pivot_tables(
    ids: np.ndarray,
    vectors: np.ndarray,
    pivot_dists: np.ndarray,
    table_rows: int = TABLE_ROWS,
) -> list[PivotTable]:
    """Partition a non-empty set of vectors into tables, sorted by nearest pivot and then by distance to it."""
    order = (
        np.lexsort((pivot_dists.min(axis=1), pivot_dists.argmin(axis=1)))
        if pivot_dists.size
        else np.arange(len(ids))
    )
    partitions = np.array_split(order, math.ceil(len(order) / table_rows))
    return [
        PivotTable(ids[rows], vectors[rows], pivot_dists[rows]) for rows in partitions
    ]


def update_top_k(
    tables: Sequence[PivotTable],
    results: list[TopK],
    queries: np.ndarray,
    pivot_dists: np.ndarray,
    k: int,
    excluded_ids: Sequence[int | None],
) -> None:
    """Update each query's ``results`` in place, scanning tables by descending upper bound and pruning the rest."""
    for query_idx, table_bounds in enumerate(
        np.column_stack([table.ceilings(queries, pivot_dists) for table in tables])
    ):
        for table_idx in np.argsort(-table_bounds):
            if table_bounds[table_idx] < results[query_idx].floor(k):
                break
            results[query_idx] = tables[table_idx].improve(
                results[query_idx],
                queries[query_idx],
                pivot_dists[query_idx],
                k,
                excluded_ids[query_idx],
            )


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert numeric lists to a matrix of doubles, zero-padded to at least ``width``. Null elements become NaN."""
    sizes = vectors.value_lengths().to_numpy()
    has_value = np.arange(max(width, sizes.max(initial=0))) < sizes[:, None]
    matrix = np.zeros(has_value.shape)
    matrix[has_value] = vectors.flatten().to_numpy(zero_copy_only=False)
    return matrix


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return each vector's Euclidean distance to each pivot. Clipping to the float32 range only loosens the bounds."""
    sq_distances = (
        squared_norms(vectors)[:, None] + squared_norms(pivots) - 2 * vectors @ pivots.T
    )
    return np.sqrt(sq_distances.clip(0, float(np.finfo(np.float32).max) ** 2)).astype(
        np.float32
    )


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Select up to ``count`` distinct pivots from ``sample`` by farthest-first traversal."""
    pivot_indices = []
    min_sq_distances = np.full(len(sample), np.inf)
    while len(pivot_indices) < count and min_sq_distances.any():
        pivot_indices.append(min_sq_distances.argmax())
        min_sq_distances = np.minimum(
            min_sq_distances, squared_norms(sample - sample[pivot_indices[-1]])
        )
    return sample[pivot_indices]


def _exact_inner_products(
    vectors: np.ndarray, query: np.ndarray, max_magnitude: float
) -> np.ndarray:
    """Compute exact inner products using the fastest numeric type that can represent ``max_magnitude``."""
    if max_magnitude < EXACT_IN_DOUBLES:
        return (vectors @ query).astype(np.int64)
    if max_magnitude < EXACT_IN_LONGS:
        return vectors.astype(np.int64) @ query.astype(np.int64)
    to_python_int = np.frompyfunc(int, 1, 1)
    return (
        (to_python_int(vectors) @ to_python_int(query))
        .clip(-MAX_SCORE, MAX_SCORE)
        .astype(np.int64)
    )


def _score_upper_bound(
    sq_norm_sums: np.ndarray, min_distance: np.ndarray, tolerance: np.ndarray
) -> np.ndarray:
    """Bound the inner product of two vectors, given the sum of their squared norms and their minimum distance."""
    return np.maximum(
        (sq_norm_sums - np.maximum(min_distance - tolerance, 0) ** 2 + tolerance**2)
        / 2,
        -float(MAX_SCORE),
    )


def _allowance(sq_norms: np.ndarray, pivot_dists: np.ndarray) -> np.ndarray:
    return ROUNDING_TOLERANCE * (
        np.sqrt(sq_norms) + pivot_dists.max(axis=-1, initial=0)
    )
