import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketwatch.llm import jaccard, queries, shingles, tiles
from basketwatch.llm.scratch import temporary_tables
from basketwatch.llm.tiles import spanning_links
from basketwatch.operators.graphs import connected_components
from tests.comparing import assert_rows_equal
from tests.llm import brute_force, corpora
from tests.llm.corpora import replace_words, generate_text


def make_numbered_words(first, last):
    return " ".join(f"w{number}" for number in range(first, last + 1))


def test_near_duplicate_groups_match_brute_force(spark, corpus, documents):
    assert_rows_equal(
        queries.near_duplicates(spark, corpus, count_links=True),
        brute_force.near_duplicates(documents),
    )


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    # Jaccard similarities of 8/10 and 10/12 meet the threshold; 8/12 and 7/9 do not.
    texts = [
        make_numbered_words(1, 12),
        make_numbered_words(1, 14),
        make_numbered_words(1, 16),
    ]
    texts += [make_numbered_words(101, 111), make_numbered_words(101, 113)]
    expected = [(0, 8, 0, 1), (1, 10, 0, 2), (2, 12, 0, 1), (3, 7, 3, 0), (4, 9, 4, 0)]
    assert_rows_equal(
        jaccard.near_duplicate_groups(
            corpora.make_documents_df(spark, texts), count_links=True
        ),
        expected,
    )


@pytest.mark.parametrize(("words", "percent"), [(5, 80), (1, 55)])
def test_finds_all_edges_across_small_blocks(spark, words, percent):
    rng = random.Random(percent)
    boilerplate = generate_text("shared", 30)
    texts = [
        replace_words(
            generate_text(i % 3, 90), rng.sample(range(90), rng.randint(0, 4))
        )
        for i in range(150)
    ]
    texts += [make_numbered_words(3 * i, 3 * i + 50) for i in range(40)]
    texts += [f"{generate_text(i, i % 12)} {boilerplate}" for i in range(100, 160)]
    rng.shuffle(texts)
    groups_df = jaccard.near_duplicate_groups(
        corpora.make_documents_df(spark, texts),
        words,
        percent,
        block_rows=7,
        count_links=True,
    )
    expected = list(brute_force.near_duplicates(enumerate(texts), words, percent))
    assert_rows_equal(groups_df, expected)
    deduplicated_df = jaccard.drop_near_duplicates(
        corpora.make_documents_df(spark, texts), words, percent, block_rows=7
    )
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        {(component,) for _, _, component, _ in expected},
    )


def test_large_near_duplicate_group_is_connected_by_few_tiles(spark):
    shingle_ids = F.array_remove(
        F.sequence(F.lit(0).cast("long"), F.lit(199)), F.col("id") % 200
    )
    constant_columns = {"size": 199, "copies": 1, "home": 0}
    shingle_sets_df = spark.range(3000).select(
        F.col("id").alias("row"),
        *(
            F.lit(value).cast("long").alias(name)
            for name, value in constant_columns.items()
        ),
        shingle_ids.alias("shingles"),
        F.slice(shingle_ids, 1, 40).alias("prefix"),
    )
    with temporary_tables(spark) as materialize:
        forest_df = spanning_links(shingle_sets_df, 80, 100, materialize)
        assert forest_df.count() == 2 * 3000
        assert_rows_equal(
            connected_components(forest_df.select("row", "root"))
            .groupBy("component")
            .count(),
            [(0, 3000)],
        )


@pytest.mark.parametrize(
    ("own_words", "groups"),
    [(lambda i: 2, 1), (lambda i: 15, 2000), (lambda i: 15 if i % 100 else 2, 1)],
    ids=["near copies", "a template that links nothing", "a template with a few hubs"],
)
def test_row_replication_across_tiles_is_bounded_when_group_spans_fifty_blocks(
    spark, monkeypatch, own_words, groups
):
    template = make_numbered_words(1, 89)
    tile_row_counts = []
    original_multiply = tiles._multiply
    texts = [
        " ".join([template, *(f"{i}x{j}" for j in range(own_words(i)))])
        for i in range(2000)
    ]

    def multiply_spy(tile_rows_df, threshold_percent):
        tile_row_counts.append(tile_rows_df.count())
        return original_multiply(tile_rows_df, threshold_percent)

    monkeypatch.setattr(tiles, "_multiply", multiply_spy)
    groups_df = jaccard.near_duplicate_groups(
        corpora.make_documents_df(spark, texts), block_rows=40
    )
    assert groups_df.select("component_id").distinct().count() == groups
    assert sum(tile_row_counts) <= 5 * len(texts)


def test_deduplication_keeps_one_row_per_group(spark):
    first, second, third = (generate_text(seed, 100) for seed in range(3))
    rows = [
        (9, first),
        (4, replace_words(first, {0})),
        (None, first),
        (7, second),
        (7, second),
        (7, replace_words(second, {0})),
    ]
    rows += [
        (None, third),
        (None, third),
        (4, "other text, same id"),
        (1, None),
        (1, None),
        (2, " "),
    ]
    deduplicated_df = jaccard.drop_near_duplicates(
        corpora.make_documents_df(spark, rows)
    )
    assert deduplicated_df.filter("doc_id = 7").count() == 1
    assert_rows_equal(deduplicated_df.filter("not doc_id <=> 7"), [rows[1], *rows[7:]])


def test_intersection_sizes_match_python_sets(monkeypatch):
    monkeypatch.setattr(shingles, "DENSE_COLUMNS", 3)
    monkeypatch.setattr(shingles, "SPARSE_PAIRS", 50)
    rng = random.Random(6)
    left, right = (
        [{*rng.sample(range(10), 5), *rng.sample(range(900), 20)} for _ in range(n)]
        for n in (60, 45)
    )
    overlap_matrix = shingles.intersection_sizes(
        pa.array(map(list, left)), pa.array(map(list, right))
    )
    assert overlap_matrix.tolist() == [
        [len(left_set & right_set) for right_set in right] for left_set in left
    ]
