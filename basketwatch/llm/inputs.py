"""Read input tables and resolve tokenizer file paths for the corpus jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from basketwatch.sources.filesystem import Folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"

# Spark's minimum file split size. A table with fewer bytes than this per core leaves some cores idle.
_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(Folder(spark, folder).child(f"{name}.parquet").path)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it is too small to yield an input split per core."""
    documents = read_table(spark, folder, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        Folder(spark, folder).child("documents.parquet").size()
        < num_cores * _MIN_SPLIT_BYTES
    )
    return documents.repartition(num_cores, "doc_id") if is_small else documents


def vocabulary_path(name: str) -> str:
    """Resolve a tokenizer file: return ``name`` if it includes a directory, otherwise its path in ``TOKENIZER_DIR``."""
    if os.path.dirname(name):
        return name
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give the path of {name}, or set TOKENIZER_DIR to the folder that holds it."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
