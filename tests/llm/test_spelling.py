"""Tests for grouping spelling variants. All words and misspellings are synthetic."""

import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketwatch.llm import position_index, spelling
from basketwatch.llm.scratch import temporary_tables
from tests.comparing import assert_rows_equal
from tests.llm import brute_force, corpora


def make_words_df(spark, words):
    return corpora.make_documents_df(spark, words).select(F.col("text").alias("word"))


def test_extracts_letter_sequences_and_lowercases_only_ascii(spark):
    documents_df = corpora.make_documents_df(
        spark, ["ÉCOLE Straße x9yz a×B œuvre", None, "", "ab ab"]
    )
    expected = [
        (0, "École"),
        (0, "straße"),
        (0, "yz"),
        (0, "a×b"),
        (0, "uvre"),
        (3, "ab"),
        (3, "ab"),
    ]
    assert_rows_equal(
        spelling.extract_words(
            documents_df.withColumn("word", F.lit("own")), min_length=2
        ),
        expected,
    )


def test_variants_resolve_transitively_to_root_and_ties_break_lexicographically(spark):
    counts = {
        "separate": 2000,
        "seperate": 200,
        "seperat": 20,
        "seperot": 2,
        "separates": 201,
        "once-only": 1,
    }
    counts |= {"ballast": 20, "béllast": 20, "bullast": 2, "short": 50}
    words = [word for word, n in counts.items() for _ in range(n)] + [
        None,
        None,
        "",
        "",
    ]
    conflicting_columns = {
        name: F.lit("own") for name in ("n", "form", "root", "size", "bucket")
    }
    assert_rows_equal(
        spelling.group_variants(
            make_words_df(spark, words).withColumns(conflicting_columns)
        ),
        [
            ("separate", None, "separate", 2000, 2, None),
            ("separates", None, "separates", 201, 1, None),
            ("seperate", "separate", "separate", 200, 2, 2000),
            ("seperat", "seperate", "separate", 20, 2, 200),
            ("seperot", "seperat", "separate", 2, 1, 20),
            ("ballast", None, "ballast", 20, 2, None),
            ("béllast", None, "béllast", 20, 2, None),
            ("bullast", "ballast", "ballast", 2, 2, 20),
        ],
    )


@pytest.mark.parametrize("bucket_words", [spelling.MAX_BUCKET_WORDS, 3])
def test_dense_vocabulary_matches_brute_force(spark, bucket_words):
    rng = random.Random(13)
    words = ["".join(rng.choices("aab😀", k=rng.randint(1, 8))) for _ in range(3000)]
    words += ["a" * 3000] * 2 + ["a" * 2999, "a" * 1500 + "b" + "a" * 1499]
    variants_df = spelling.group_variants(
        make_words_df(spark, words), 1, 1, 1.5, bucket_words
    )
    assert_rows_equal(variants_df, brute_force.spelling_variants(words, 1, 1, 1.5))


def test_words_with_long_common_prefix_are_split_into_small_buckets(spark):
    vocabulary_df = (
        spark.range(10_000)
        .select(F.format_string("international%04d", "id"), F.lit(2))
        .toDF("word", "n")
    )
    with temporary_tables(spark) as store:
        bucket_sizes_df = (
            spelling._assign_buckets(vocabulary_df, 7, 200, store)
            .groupBy("bucket")
            .count()
        )
        max_bucket_size, total_rows = bucket_sizes_df.select(
            F.max("count"), F.sum("count")
        ).first()
    assert max_bucket_size <= 200 and total_rows <= 12 * 10_000


def test_buckets_sharing_lanes_are_searched_independently(monkeypatch):
    monkeypatch.setattr(position_index, "LANES_AT_ONCE", 500)
    rng = np.random.default_rng(5)
    bucket_bounds = np.array([0, 2, 64, 65, 200, 203, 400])
    letters = np.column_stack([rng.integers(1, 4, (400, 4)), rng.integers(0, 3, 400)])
    words = [tuple(letter for letter in row if letter) for row in letters.tolist()]
    expected_neighbors = [
        [
            j
            for j in range(start, end)
            if min(len(words[i]), len(words[j])) == 4
            and words[i][:3] != words[j][:3]
            and brute_force.is_one_edit_apart(words[i], words[j])
        ]
        for start, end in pairwise(bucket_bounds)
        for i in range(start, end)
    ]
    counts, first_neighbors = position_index.find_near_words(letters, bucket_bounds, 3)
    assert counts.tolist() == list(map(len, expected_neighbors))
    assert first_neighbors.tolist() == [
        min(neighbors, default=400) for neighbors in expected_neighbors
    ]


def test_min_ratio_must_exceed_one(spark):
    with pytest.raises(ValueError, match="commoner"):
        spelling.group_variants(make_words_df(spark, []), min_ratio=1)
