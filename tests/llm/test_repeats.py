import random

import numpy as np
import pytest

from basketwatch.llm import queries, repeats
from basketwatch.llm.suffix_array import suffix_array
from tests.comparing import assert_rows_equal
from tests.llm import brute_force, corpora
from tests.llm.corpora import generate_text


def assert_matches_brute_force(spark, texts, window_length, bucket_bytes):
    rows = repeats.without_repeats(
        corpora.make_documents_df(spark, texts), window_length, bucket_bytes
    ).collect()
    actual = sorted(
        (row.doc_id, len(row.removed), brute_force.sha256(row.kept)) for row in rows
    )
    assert actual == [
        (row[0], *row[3:])
        for row in brute_force.remove_repeated_substrings(
            enumerate(texts), window_length
        )
    ]


def test_suffix_array_matches_sorted_suffixes():
    rng = random.Random(3)
    for size in [*range(40), 500, 501, 502]:
        for alphabet in ([0], [0, 1], [0, 7, 255], [0, 2**40]):
            symbols = rng.choices(alphabet, k=size)
            expected = sorted(range(size), key=lambda start: symbols[start:])
            assert suffix_array(np.array(symbols, np.int64)).tolist() == expected


def test_repeated_passages_match_brute_force(spark, corpus, documents):
    assert_rows_equal(
        queries.repeated_passages(spark, corpus),
        brute_force.remove_repeated_substrings(documents, 100),
    )


def test_removes_only_full_windows_within_document_boundaries(spark):
    passage = generate_text(1, 100)
    texts = [
        passage[:60],
        passage[60:120],
        passage[:120],
        f"<{passage[:99]}>",
        f"[{passage[:100]}]",
        "z" * 101,
    ]
    deduplicated_df = repeats.without_repeats(
        corpora.make_documents_df(spark, texts)
    ).select("doc_id", "kept")
    assert_rows_equal(
        deduplicated_df, enumerate(text.encode() for text in [*texts[:4], "[]", "z"])
    )


@pytest.mark.parametrize("length", [1, 12])
def test_random_texts_match_brute_force_with_small_buckets(spark, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("ab\x00é"[: 2 + i % 3], k=rng.randint(0, 300)))
        for i in range(40)
    ]
    assert_matches_brute_force(spark, texts, length, bucket_bytes=2000)


def test_high_frequency_passage_is_split_across_buckets(spark):
    passage = generate_text("shared", 40)
    texts = [
        f"{generate_text(i, 8)} {passage} {generate_text(-i, 8)}" if i % 3 else passage
        for i in range(240)
    ]
    assert_matches_brute_force(spark, texts, 100, bucket_bytes=16_000)


def test_handles_duplicate_and_null_ids(spark):
    first_text = generate_text(1, 30)
    second_text = generate_text(2, 30)
    rows = [
        (None, first_text),
        (5, first_text),
        (5, first_text),
        (7, second_text + "a"),
        (7, second_text + "b"),
    ]
    lengths_df = repeats.without_repeats(
        corpora.make_documents_df(spark, rows)
    ).selectExpr("doc_id", "length(kept)")
    assert_rows_equal(
        lengths_df,
        [
            (5, len(first_text)),
            (5, len(first_text)),
            (7, 1),
            (7, len(second_text) + 1),
            (None, 0),
        ],
    )
