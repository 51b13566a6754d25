"""Jobs that value fund holdings at market prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketwatch.operators import trends, valuation
from basketwatch.operators.cost_basis import compute_cost_basis
from basketwatch.operators.dating import infer_price_dates
from basketwatch.operators.snapshots import get_valued_positions
from basketwatch.plans.inputs import LatestRunInputs, read_all_lots
from basketwatch.plans.networks import fund_families
from basketwatch.session import materialize_columnar
from basketwatch.sources.tables import FolderPaths, read_table


def fund_value_attribution(spark: SparkSession, tables: FolderPaths) -> DataFrame:
    """Attribute each fund's change in value between runs to price changes, purchases and sales."""
    return valuation.compute_value_attribution(
        read_all_lots(spark, tables), read_table(spark, tables, "daily_quotes")
    )


def fund_price_risk(
    spark: SparkSession, tables: FolderPaths, tail: float = 0.05
) -> DataFrame:
    """Estimate each fund's volatility and tail risk by applying historical ledger returns to its latest holdings.

    Returns from suspected stock splits are excluded.
    """
    returns_df = materialize_columnar(
        trends.compute_price_returns(read_table(spark, tables, "share_ledger"))
    )
    return valuation.compute_price_risk(
        get_valued_positions(LatestRunInputs(spark, tables).lots), returns_df, tail
    )


def fund_tracking_difference(
    spark: SparkSession, tables: FolderPaths, min_jaccard: float = 0.7
) -> DataFrame:
    """Compare each fund's price return with its family's mean to detect funds that drift from their index."""
    families_df = fund_families(spark, tables, min_jaccard)
    return valuation.compute_tracking_differences(
        fund_value_attribution(spark, tables), families_df
    )


def price_implied_dates(
    spark: SparkSession, tables: FolderPaths, tolerance: float = 0.001
) -> DataFrame:
    """Infer each file's valuation date from closing prices, to fill in missing dates and detect misparsed ones."""
    quotes_df = read_table(spark, tables, "daily_quotes")
    file_log_df = read_table(spark, tables, "file_log")
    return infer_price_dates(
        read_all_lots(spark, tables), quotes_df, file_log_df, tolerance
    )


def security_cost_basis(spark: SparkSession, tables: FolderPaths) -> DataFrame:
    """Estimate each security's average cost per share across all funds, and its unrealized and realized gains."""
    ledger_df = read_table(spark, tables, "share_ledger")
    return compute_cost_basis(ledger_df, trends.estimate_split_factors(ledger_df))
