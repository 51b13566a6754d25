"""Convert raw documents to training tokens: identify languages, deduplicate, decontaminate, redact and encode.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages but the
last preserve the input schema, including any columns besides ``doc_id``, ``text`` and ``lang``. Null, empty and
duplicate rows are handled by each stage's underlying operator, and long texts are never truncated. Empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwatch.llm import bpe, decontamination, jaccard, language, pii
from basketwatch.llm.batches import to_utf8_bytes
from basketwatch.llm.inputs import BYTE_RANKS, read_table, vocabulary_path
from basketwatch.llm.scratch import rolling_materializer
from basketwatch.operators.costly_rows import repartition_to_all_cores


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop documents with no close match or no letters."""
    docs = repartition_to_all_cores(docs, "doc_id")
    return language.drop_rejected(docs, language.fit(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return jaccard.drop_near_duplicates(repartition_to_all_cores(docs, "doc_id"))


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that overlap a benchmark item and drop documents that are mostly contaminated."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return _refresh_char_counts(
        decontamination.decontaminate(
            repartition_to_all_cores(docs, "doc_id"), benchmark_df
        )
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. No documents are dropped."""
    return _refresh_char_counts(pii.redact(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the IDs decode to its text)."""
    texts_df = repartition_to_all_cores(docs.select("doc_id", "text"), "doc_id")
    round_trip = F.col("decoded") == to_utf8_bytes("text")
    encoded_df = bpe.with_round_trip(texts_df, vocabulary_path(BYTE_RANKS))
    return encoded_df.select(
        "doc_id", "n_tokens", "token_ids", round_trip.alias("round_trip")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("personal_data", redact_personal_data),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results in the shared directory."""
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    docs = read_table(spark, sf_dir, "documents")
    materialize = rolling_materializer(spark)
    for stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` if the column exists."""
    dtype = dict(docs.dtypes).get("n_chars")
    return (
        docs.withColumn("n_chars", F.coalesce(F.length("text").cast(dtype), "n_chars"))
        if dtype
        else docs
    )
