import random

import pytest

from basketwatch.llm import decontamination, queries, scratch
from tests.comparing import assert_rows_equal
from tests.llm import brute_force, corpora
from tests.llm.corpora import generate_text


def test_contamination_report_matches_brute_force(spark, corpus, documents):
    reference_rows = brute_force.measure_contamination(
        documents, corpora.read(corpus, "benchmark", "item_id", "text")
    )
    expected = [
        (*row, len(item_ids), brute_force.sha256(",".join(item_ids)), row[2] > 0)
        for *row, item_ids in reference_rows
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.benchmark_contamination(spark, corpus), expected)


@pytest.mark.parametrize(
    ("window", "automaton_bytes"), [(1, 10_000), (6, 10_000), (6, 200)]
)
def test_small_vocabulary_matches_brute_force_with_single_or_multiple_automata(
    spark, window, automaton_bytes
):
    rng = random.Random(window)
    items = [(i, " ".join(rng.choices("abc", k=rng.randint(3, 14)))) for i in range(30)]
    texts = [" ".join(rng.choices("aabbccd", k=rng.randint(0, 30))) for _ in range(400)]
    benchmark_df = corpora.make_table_df(spark, items, "benchmark")
    result_df = decontamination.with_contamination(
        corpora.make_documents_df(spark, texts), benchmark_df, window, automaton_bytes
    )
    expected = brute_force.measure_contamination(enumerate(texts), items, window)
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected
    )


def test_removes_matched_spans_and_drops_heavily_contaminated_documents(spark):
    item = generate_text("item", 14)
    prefix = generate_text(1, 10, "cc")
    suffix = generate_text(2, 10, "bb")
    nine_words = " ".join(item.split()[:9])
    texts = [
        f"{prefix} ({item.upper()}) {suffix}",
        f"{item} {suffix}",
        f"{nine_words} {suffix}",
        None,
        "",
    ]
    documents_df = corpora.make_documents_df(spark, texts)
    benchmark_df = corpora.make_table_df(spark, [(None, item)], "benchmark")
    expected = [(0, f"{prefix} () {suffix}"), (2, texts[2]), (3, None), (4, "")]
    assert_rows_equal(
        decontamination.decontaminate(documents_df, benchmark_df), expected
    )
    contaminated_df = decontamination.with_contamination(
        documents_df, benchmark_df
    ).filter("n_hit > 0")
    assert_rows_equal(
        contaminated_df.select("doc_id", "longest_match", "item_ids"),
        [(0, 14, []), (1, 14, [])],
    )


def test_drops_document_when_span_removal_creates_new_match(spark):
    inner_item = generate_text("inner", 12)
    outer_words = generate_text("outer", 10).split()
    clean_text = generate_text(3, 40, "bb")
    texts = [
        " ".join([*outer_words[:5], inner_item, *outer_words[5:], clean_text]),
        f"{clean_text} {inner_item}",
    ]
    benchmark_df = corpora.make_table_df(
        spark, [(1, inner_item), (2, " ".join(outer_words))], "benchmark"
    )
    assert_rows_equal(
        decontamination.decontaminate(
            corpora.make_documents_df(spark, texts), benchmark_df
        ),
        [(1, f"{clean_text} ")],
    )


def test_removes_all_matches_with_single_or_multiple_automata(spark):
    rng = random.Random(0)
    items = [(i, " ".join(rng.choices("abcd", k=rng.randint(3, 8)))) for i in range(8)]
    texts = [" ".join(rng.choices("abcd", k=30)) for _ in range(300)]
    documents_df = corpora.make_documents_df(spark, texts)
    benchmark_df = corpora.make_table_df(spark, items, "benchmark")
    clean_rows = [
        tuple(row)
        for row in decontamination.decontaminate(
            documents_df, benchmark_df, 4
        ).collect()
    ]
    assert any(text != texts[doc_id] for doc_id, text in clean_rows)
    assert not any(
        n_hit
        for _, _, n_hit, _ in brute_force.measure_contamination(clean_rows, items, 4)
    )
    assert_rows_equal(
        decontamination.decontaminate(
            documents_df, benchmark_df, 4, automaton_bytes=50
        ),
        clean_rows,
    )


def test_partitioned_benchmark_takes_three_scans_and_materializes_only_contaminated_text(
    spark, monkeypatch
):
    items = [(i, generate_text(f"item {i}", 12)) for i in range(200)]
    texts = [generate_text(i, 60, "bb") for i in range(300)] + [
        f"{items[7][1]} {items[i][1]}" for i in range(20)
    ]
    rows_read = spark.sparkContext.accumulator(0)
    materialized_texts = []
    original_materialize = scratch.materialize_columnar

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def materialize_spy(df, within):
        materialized_df = original_materialize(df, within)
        if {"digest", "text"} <= set(materialized_df.columns):
            materialized_texts.extend(
                bytes(row.text).decode() for row in materialized_df.collect()
            )
        return materialized_df

    monkeypatch.setattr(scratch, "materialize_columnar", materialize_spy)
    monkeypatch.setattr(decontamination, "ROUTED_BYTES", 500)
    documents_df = corpora.make_documents_df(spark, texts)
    benchmark_df = corpora.make_table_df(spark, items, "benchmark")
    result_df = decontamination.with_contamination(
        documents_df.mapInArrow(count_rows, documents_df.schema), benchmark_df, 10, 400
    )
    expected = brute_force.measure_contamination(enumerate(texts), items, 10)
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected
    )
    assert rows_read.value == 3 * len(texts) and sorted(materialized_texts) == sorted(
        texts[300:]
    )


def test_empty_benchmark_leaves_documents_unchanged(spark):
    clean_df = decontamination.decontaminate(
        corpora.make_documents_df(spark, ["a b"]),
        corpora.make_table_df(spark, [], "benchmark"),
    )
    assert_rows_equal(clean_df, [(0, "a b")])


@pytest.mark.parametrize(
    ("limit", "value"), [("window", 0), ("max_coverage", -0.1), ("max_coverage", 50)]
)
def test_rejects_invalid_limits(spark, limit, value):
    documents_df = corpora.make_documents_df(spark, ["a b"])
    benchmark_df = corpora.make_table_df(spark, [(1, "a b")], "benchmark")
    with pytest.raises(ValueError, match=limit):
        decontamination.decontaminate(documents_df, benchmark_df, **{limit: value})
