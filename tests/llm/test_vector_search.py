"""Tests for exact top-k vector search. All vectors are synthetic."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketwatch.llm import queries, vector_search
from basketwatch.llm.pivots import (
    TopK,
    PivotTable,
    choose_pivots,
    pivot_distances,
    update_top_k,
    build_pivot_tables,
)
from basketwatch.llm.vector_search import (
    build_index,
    extend_index,
    load_index,
    save_index,
    search,
)
from tests.comparing import assert_rows_equal
from tests.llm import brute_force, corpora
from tests.support import settings

EDGE_CASE_VECTORS = [
    (0, [1, 0.5, -0.25]),
    (0, [1, 0.5, -0.25]),
    (100, [-(2**-20), 2**-20]),
    (-100, []),
    (200, [1, None, 0]),
    (300, None),
    (400, [math.nan, 0, 0]),
    (5, [math.inf, 0, 0]),
    (None, [1, 1, 1]),
    (6, [0, 0, 0]),
    (7, [2**20, 2**20, 2**-10, 3]),
    (500, [2**20, -(2**19), 2**-10]),
]


def make_embeddings_df(spark, rows):
    return corpora.make_table_df(spark, rows, "embeddings")


def generate_clustered_vectors(num_vectors, dim, seed):
    """Generate integer-valued vectors with varying norms, clustered around 20 centers."""
    rng = np.random.default_rng(seed)
    centers = rng.normal(0, 300, (20, dim))
    return np.floor(
        centers[rng.integers(20, size=num_vectors)]
        + rng.normal(0, 10, (num_vectors, dim))
    )


def test_sample_neighbors_match_brute_force(spark, sample):
    vectors = corpora.read(sample, "embeddings", "vec_id", "embedding")
    query_rows = [row for row in vectors if row[0] % 100 == 0]
    assert_rows_equal(
        queries.nearest_vectors(spark, sample),
        brute_force.nearest_vectors(vectors, query_rows, 10),
    )


def test_handles_edge_case_vectors_and_scores_beyond_double_precision(spark, tmp_path):
    query_rows = [
        row for row in EDGE_CASE_VECTORS if row[0] is not None and row[0] % 100 == 0
    ]
    expected = list(brute_force.nearest_vectors(EDGE_CASE_VECTORS, query_rows, 10))
    assert (500, 1, 7, 2**59 + 1) in expected
    assert_rows_equal(
        queries.nearest_vectors(
            spark, corpora.write(tmp_path, embeddings=EDGE_CASE_VECTORS)
        ),
        expected,
    )


def test_tie_breaking_is_consistent_across_batches_and_query_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "STRETCH_BYTES", 2000)
    rows = [
        (i, (vector // 64).tolist())
        for i, vector in enumerate(generate_clustered_vectors(600, 3, seed=1))
    ]
    rows += [(1000 - i, rows[0][1]) for i in range(300)]
    query_rows = rows[::40]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        result_df = search(
            build_index(make_embeddings_df(spark, rows), scale=1, pivots=5),
            make_embeddings_df(spark, query_rows),
            7,
            block_bytes=5000,
        )
    assert_rows_equal(
        result_df, brute_force.nearest_vectors(rows, query_rows, 7, scale=1)
    )


def test_handles_external_queries_of_any_dimension_and_conflicting_columns(spark):
    conflicting_columns = {
        name: F.lit("own")
        for name in ("id", "vector", "query", "rank", "score", "to_pivots")
    }
    rows = [(1, [1, 2]), (2, [3, -1])]
    query_rows = [(1, [1]), (2, [0, 1, 9])]
    index = build_index(
        make_embeddings_df(spark, rows).withColumns(conflicting_columns), scale=1
    )
    result_df = search(
        index,
        make_embeddings_df(spark, query_rows).withColumns(conflicting_columns),
        skip_own=False,
    )
    assert_rows_equal(
        result_df, [(1, 1, 2, 3), (1, 2, 1, 1), (2, 1, 1, 2), (2, 2, 2, -1)]
    )
    assert search(index, make_embeddings_df(spark, [])).isEmpty()
    assert search(
        build_index(make_embeddings_df(spark, [])),
        make_embeddings_df(spark, query_rows),
    ).isEmpty()


def test_supports_large_components_and_clamps_scores_only_on_int64_overflow(spark):
    large, int64_max = 2.0**127, 2**63 - 1
    rows = [
        (1, [large, -large, 3]),
        (2, [1, 1, 0]),
        (3, [large, 0, 0]),
        (4, [-large, -large, 0]),
        (5, [-large, 0, 0]),
    ]
    result_df = search(
        build_index(make_embeddings_df(spark, rows)),
        make_embeddings_df(spark, [(0, [1, 1, 1])]),
        k=4,
    )
    assert_rows_equal(
        result_df.drop("query_id"),
        [(1, 3, int64_max), (2, 1, 3 * 2**20), (3, 2, 2 * 2**20), (4, 4, -int64_max)],
    )


@pytest.mark.parametrize("offset", [0, 10**7])
def test_scores_do_not_exceed_upper_bounds(offset):
    vectors = generate_clustered_vectors(500, 8, seed=2) + offset
    distances = pivot_distances(vectors, choose_pivots(vectors, 16))
    table = PivotTable(np.arange(500), vectors, distances)
    assert all(
        (table.score_bounds(query, query_distances) >= vectors @ query).all()
        for query, query_distances in zip(vectors, distances)
    )


def test_pivots_prune_most_candidates_in_clustered_table():
    vectors = generate_clustered_vectors(5000, 32, seed=3)
    distances = pivot_distances(vectors, choose_pivots(vectors, 32))
    table = PivotTable(np.arange(5000), vectors, distances)
    for query, query_distances in zip(vectors[:50], distances):
        assert (
            table.improve(TopK(), query, query_distances, 10, None).scores.tolist()
            == sorted(vectors @ query)[:-11:-1]
        )
    assert table.evaluated < 50 * 5000 / 10


@pytest.mark.parametrize("offset", [0, 10**7])
def test_row_bounds_do_not_exceed_table_upper_bound(offset):
    vectors = generate_clustered_vectors(500, 8, seed=4) + offset
    distances = pivot_distances(vectors, choose_pivots(vectors, 16))
    for table in build_pivot_tables(np.arange(500), vectors, distances, table_rows=30):
        max_bounds = [
            table.score_bounds(query, query_distances).max()
            for query, query_distances in zip(vectors, distances)
        ]
        assert (table.ceilings(vectors, distances) >= max_bounds).all()


def test_prunes_most_tables_for_clustered_vectors(monkeypatch):
    scanned_tables = []
    original_improve = PivotTable.improve
    monkeypatch.setattr(
        PivotTable,
        "improve",
        lambda table, *args: scanned_tables.append(table)
        or original_improve(table, *args),
    )
    ids = np.arange(10_000)
    vectors = generate_clustered_vectors(10_000, 32, seed=5)
    distances = pivot_distances(vectors, choose_pivots(vectors, 32))
    tables = build_pivot_tables(ids, vectors, distances, table_rows=100)
    results = [TopK()] * 50
    update_top_k(tables, results, vectors[:50], distances[:50], 10, [None] * 50)
    assert [top_k.scores.tolist() for top_k in results] == [
        sorted(vectors @ query)[:-11:-1] for query in vectors[:50]
    ]
    assert len(scanned_tables) < 50 * len(tables) / 4


@pytest.mark.parametrize("pivots", [0, 4])
def test_ties_between_duplicates_across_tables_break_by_lowest_id(pivots):
    ids = np.arange(900)[::-1]
    vectors = generate_clustered_vectors(900, 3, seed=6) // 64
    vectors[::3] = vectors[np.argmax((vectors**2).sum(axis=1))]
    distances = pivot_distances(vectors, choose_pivots(vectors, pivots))
    results = [TopK()] * 30
    update_top_k(
        build_pivot_tables(ids, vectors, distances, 20),
        results,
        vectors[:30],
        distances[:30],
        7,
        ids,
    )
    for query_id, query, top_k in zip(ids, vectors, results):
        ranked = sorted(
            (-score, vec_id)
            for score, vec_id in zip(vectors @ query, ids)
            if vec_id != query_id
        )
        assert top_k.ids.tolist() == [vec_id for _, vec_id in ranked[:7]]


@pytest.mark.parametrize("first_rows", [0, 60])
def test_reloaded_and_extended_index_matches_brute_force(spark, mounted, first_rows):
    rows = [
        (1000 + i, (vector / 256).tolist())
        for i, vector in enumerate(generate_clustered_vectors(120, 2, seed=7))
    ]
    initial_index = build_index(make_embeddings_df(spark, rows[:first_rows]), scale=256)
    remaining_rows = rows[first_rows:]
    save_index(initial_index, f"{mounted}/index [1]")
    index = load_index(spark, f"{mounted}/index [1]")
    assert np.array_equal(index.pivots, initial_index.pivots)
    for new_rows in (remaining_rows, EDGE_CASE_VECTORS, []):
        index = extend_index(index, make_embeddings_df(spark, new_rows))
    query_rows = [*rows[::30], (7, [1, -1, 2, 4]), (-100, [])]
    expected = brute_force.nearest_vectors(
        rows + EDGE_CASE_VECTORS, query_rows, 10, scale=256
    )
    assert_rows_equal(search(index, make_embeddings_df(spark, query_rows)), expected)


def test_save_does_not_overwrite_and_load_rejects_incomplete_index(spark, tmp_path):
    (tmp_path / "pivots.json").write_text('{"scale": 1024, "sha')
    with pytest.raises(FileNotFoundError, match="no complete index"):
        load_index(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        save_index(build_index(make_embeddings_df(spark, [])), str(tmp_path))


def test_rejects_invalid_pivot_count_and_k(spark):
    with pytest.raises(ValueError, match="pivot"):
        build_index(make_embeddings_df(spark, []), pivots=0)
    with pytest.raises(ValueError, match="k must"):
        search(None, make_embeddings_df(spark, []), k=0)
