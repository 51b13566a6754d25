"""Per-security time series analyses of the share ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketwatch.operators import trends
from basketwatch.sources.tables import FolderPaths, read_table


def ledger_rolling_trends(
    spark: SparkSession, tables: FolderPaths, runs: int = 5
) -> DataFrame:
    """Compute rolling metrics of shares held, price and volume for each security."""
    return trends.compute_rolling_trends(
        read_table(spark, tables, "share_ledger"), runs
    )


def accumulation_streaks(
    spark: SparkSession, tables: FolderPaths, min_steps: int = 3
) -> DataFrame:
    """Find securities with net buying or net selling across all funds for several consecutive runs."""
    return trends.find_accumulation_streaks(
        read_table(spark, tables, "share_ledger"), min_steps
    )


def signal_forward_returns(spark: SparkSession, tables: FolderPaths) -> DataFrame:
    """Backtest the flow signals by computing the forward returns after each signal."""
    return trends.compute_signal_forward_returns(
        read_table(spark, tables, "share_ledger")
    )


def split_candidates(spark: SparkSession, tables: FolderPaths) -> DataFrame:
    """Flag large changes in shares held that are likely stock splits rather than trades."""
    return trends.find_split_candidates(read_table(spark, tables, "share_ledger"))


def unusual_flows(
    spark: SparkSession, tables: FolderPaths, min_score: float = 10.0
) -> DataFrame:
    """Flag changes in shares held that are outliers relative to the security's own history."""
    return trends.find_unusual_flows(
        read_table(spark, tables, "share_ledger"), min_score
    )
