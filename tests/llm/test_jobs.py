"""Tests common to all corpus operators: empty inputs, column name conflicts, query plans and SQL parity."""

import duckdb
import pytest
from pyspark.sql import functions as F

from basketwatch import cli
from basketwatch.llm import (
    bpe,
    decontamination,
    fingerprints,
    jaccard,
    language,
    pii,
    queries,
    queries_sql,
    repeats,
    scratch,
    sharding,
    token_counts,
    warc,
)
from basketwatch.llm.inputs import (
    BYTE_RANKS,
    WORD_TOKENIZER,
    read_table,
    vocabulary_path,
)
from tests.comparing import assert_rows_equal
from tests.llm import corpora
from tests.support import settings

JOBS = cli.discover_jobs([queries])

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "computed content decoded document fingerprint found found_ kept lang_pred n_hit n_tokens order personal_data "
    "rank record rejected removed row score shard size slot source start token_ids version _place"
).split()


def items(documents):
    return corpora.make_table_df(
        documents.sparkSession, corpora.BENCHMARK_ITEMS, "benchmark"
    ).withColumn("words", F.lit(1))


def encode_and_decode(documents):
    ranks_path = vocabulary_path(BYTE_RANKS)
    return bpe.with_decoded(bpe.with_token_ids(documents, ranks_path), ranks_path)


# Operators that add columns, each paired with its output columns that appear in CONFLICTING_COLUMN_NAMES.
OPERATORS = {
    "pii": (pii.with_personal_data, "personal_data"),
    "counts": (
        lambda df: token_counts.with_token_counts(df, vocabulary_path(WORD_TOKENIZER)),
        "n_tokens",
    ),
    "shards": (lambda df: sharding.with_shards(df, "doc_id", [1, 2]), "shard slot"),
    "language": (
        lambda df: language.with_languages(df, language.fit(df)),
        "lang_pred score rejected",
    ),
    "repeats": (repeats.without_repeats, "removed kept"),
    "fingerprints": (fingerprints.with_fingerprints, "fingerprint"),
    "bpe": (encode_and_decode, "token_ids n_tokens decoded"),
    "contamination": (
        lambda df: decontamination.with_contamination(df, items(df)),
        "n_hit",
    ),
}


def capture_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows(spark, empty_corpus, name):
    assert JOBS[name](spark, empty_corpus).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_edge_case_rows_and_passthrough_columns(spark, name):
    operator, output_columns = OPERATORS[name]
    rows = [(1, corpora.generate_text(1, 40), "aa")] * 2 + [
        (1, "", "bb"),
        (None, "a@b.c item", None),
        (None, None, None),
    ]
    documents_df = corpora.make_table_df(spark, rows, "documents").withColumns(
        {name: F.lit("own") for name in CONFLICTING_COLUMN_NAMES}
    )
    result = operator(documents_df.withColumn("a.b", F.lit("own"))).toArrow()
    assert len(set(result.column_names)) == result.num_columns
    assert sorted(
        map(repr, result.select(["doc_id", "text", "lang"]).to_pylist())
    ) == sorted(repr(dict(zip(["doc_id", "text", "lang"], row))) for row in rows)
    overwritten_columns = {
        name
        for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]
        if result[name].to_pylist() != ["own"] * len(rows)
    }
    assert overwritten_columns == set(output_columns.split())


def test_operators_with_fixed_output_schema_ignore_extra_columns(spark, output):
    extra_columns = {
        name: F.lit("own")
        for name in [
            *CONFLICTING_COLUMN_NAMES,
            "page",
            "payload",
            "original",
            "digest",
            "n_links",
        ]
    }
    documents_df = corpora.make_documents_df(
        spark, [(3, "a b"), (3, "a b"), (None, "A B"), (None, None)]
    ).withColumns(extra_columns)
    expected = [(3, 1, 3, 2), (3, 1, 3, 2), (None, 1, 3, 2), (None, 0, None, 0)]
    assert_rows_equal(
        jaccard.near_duplicate_groups(documents_df, count_links=True), expected
    )
    warc.write_archives(
        corpora.make_table_df(spark, [(1, "u", "x")], "pages").withColumns(
            extra_columns
        ),
        output,
    )
    assert_rows_equal(
        warc.read_archives(spark, output).select("page_id", "url", "payload"),
        [(1, "u", b"x")],
    )


@pytest.mark.parametrize("name", ["pii", "fingerprints", "shards"])
def test_native_operators_avoid_python_udfs_and_single_partition(
    spark, sample, capsys, name
):
    plan = capture_plan(
        OPERATORS[name][0](read_table(spark, sample, "documents")), capsys
    )
    assert (
        "Python" not in plan and "Arrow" not in plan and "SinglePartition" not in plan
    )


@pytest.mark.parametrize(
    "name", ["pii", "counts", "language", "fingerprints", "contamination"]
)
def test_filtered_scan_avoids_shuffle_and_duplicate_udf_evaluation(
    spark, sample, capsys, name
):
    operator, output_columns = OPERATORS[name]
    plan = capture_plan(
        operator(read_table(spark, sample, "documents")).filter(
            F.isnotnull(output_columns.split()[0])
        ),
        capsys,
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") <= 1


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.benchmark_contamination, queries_sql.CONTAMINATION),
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS),
        (queries.spelling_variants, queries_sql.SPELLING_VARIANTS),
        (queries.conversation_repairs, queries_sql.CONVERSATION_REPAIRS),
    ],
    ids=[
        "near_duplicates",
        "benchmark_contamination",
        "nearest_vectors",
        "spelling_variants",
        "conversation_repairs",
    ],
)
def test_job_matches_reference_sql(spark, data_root, job, statement):
    input_dir = data_root / "sf0.001"
    with duckdb.connect() as conn:
        for name in corpora.SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{input_dir / name}.parquet'")
        expected = conn.sql(statement)
        result_df = job(spark, str(input_dir))
        assert result_df.columns == expected.columns
        assert_rows_equal(result_df, expected.fetchall())


def test_broadcasts_only_tables_below_size_threshold(spark, capsys):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for row_bytes, is_broadcast in (
            (0, True),
            (scratch.BROADCAST_BYTES // 10, False),
        ):
            joined_df = spark.range(100).join(
                scratch.broadcast_if_small(spark.range(10), row_bytes), "id"
            )
            assert (
                "Broadcast" in capture_plan(joined_df, capsys),
                joined_df.count(),
            ) == (is_broadcast, 10)


def test_jobs_run_from_cli(spark, odd_corpus, output):
    assert (
        cli.main(
            ["token_counts", "-i", odd_corpus, "--limit", "0", "--result", output],
            [queries],
        )
        == 0
    )
    counts_df = spark.read.parquet(output)
    assert counts_df.filter("over_limit = (n_tokens > 0)").count() == len(
        corpora.EDGE_CASE_DOCUMENTS
    )
