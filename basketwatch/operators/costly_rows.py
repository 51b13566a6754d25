"""Helpers for stages with a high per-row cost, such as those where each row is an entire file or page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def repartition_to_all_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has fewer partitions; otherwise return it unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *keys)
        if df.rdd.getNumPartitions() < num_cores
        else df
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive computed columns without recomputing them.

    Spark pushes a regular filter below projections and inlines their expressions once per reference.
    Dropping rows with a generator (``explode``) avoids this, because the generator is not pushed down.
    """
    return df.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")
