"""Build snapshots: all funds' lots on a run date, scored for data quality risk.

A *lot* is one line of a fund's file that holds a positive number of shares. A *position* is the sum
of a fund's lots of one security.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketwatch import rules
from basketwatch.functions.dates import utc_date, weekday_lag
from basketwatch.functions.numbers import finite_or_null, is_positive, positive_or_null
from basketwatch.functions.text import normal_ticker, null_to_empty
from basketwatch.operators.freshness import get_last_file_per_fund
from basketwatch.operators.skew import join_lookup

FUND_DAY_KEY = ["run_date", "etf_ticker"]
SECURITY_DAY_KEY = ["run_date", "holding_ticker"]


def to_lots(holdings: DataFrame) -> DataFrame:
    """Filter ``holdings`` to lots, normalize their tickers and replace non-finite values with null.

    ``reported_value`` preserves the issuer's value, since pricing may later overwrite ``market_value``.
    """
    return holdings.filter(is_positive("shares")).withColumns(
        {
            "holding_ticker": null_to_empty(normal_ticker("holding_ticker")),
            "market_value": finite_or_null("market_value"),
            "reported_value": finite_or_null("market_value"),
            "weight_percent": finite_or_null("weight_percent"),
        }
    )


def to_positions(lots: DataFrame) -> DataFrame:
    """Aggregate lots by run date, fund and ticker. ``value`` sums only positive reported values."""
    return lots.groupBy(*FUND_DAY_KEY, "holding_ticker").agg(
        F.sum("shares").alias("shares"),
        F.sum(positive_or_null("market_value")).alias("value"),
    )


def get_valued_positions(lots: DataFrame) -> DataFrame:
    """Return the positions with a positive reported ``value``. Expects the lots of a single run date."""
    return to_positions(lots.filter(F.col("market_value") > 0)).select(
        "etf_ticker", "holding_ticker", "value"
    )


def exclude_late_arrivals(holdings: DataFrame) -> DataFrame:
    """Drop rows loaded after the end of their run date in UTC. Rows with a null ``loaded_at`` are kept."""
    return holdings.filter(
        F.isnull("loaded_at") | (utc_date("loaded_at") <= F.col("run_date"))
    )


def score_snapshot(
    lots: DataFrame,
    file_log: DataFrame,
    min_ratio: float = rules.RISKY_CONTRIBUTION_THRESHOLD,
    min_lag: int = rules.STALE_LAG_THRESHOLD,
    lines: Column | int = 1,
) -> DataFrame:
    """Add each lot's file date, lag and fraction of the security's total shares across all funds.

    ``data_risk`` flags lots that are both large contributors and stale, as they make the security's total unreliable.
    ``lines`` is the number of identical lines that each row represents.
    """
    file_dates = get_last_file_per_fund(file_log).select(
        *FUND_DAY_KEY,
        F.col("file_date").alias("as_of_date"),
        weekday_lag("file_date", "run_date").alias("days_lag"),
    )
    totals = lots.groupBy(*SECURITY_DAY_KEY).agg(
        F.sum(F.col("shares") * lines).alias("total_market_shares")
    )
    lots_with_lag = join_lookup(lots, file_dates, FUND_DAY_KEY, "left").fillna(
        {"days_lag": rules.UNKNOWN_LAG}
    )
    ratio = F.col("shares") / F.col("total_market_shares")
    return join_lookup(lots_with_lag, totals, SECURITY_DAY_KEY).withColumns(
        {
            "contribution_ratio": ratio,
            "data_risk": (ratio >= min_ratio) & (F.col("days_lag") >= min_lag),
        }
    )


def compute_security_checks(
    snapshot: DataFrame,
    tolerance: float = rules.RATIO_TOLERANCE,
    lines: Column | int = 1,
    **extra_aggs: Column,
) -> DataFrame:
    """Count lots and risky lots per run date and ticker, check that their ratios sum to 1, and add ``extra_aggs``."""
    ratio_sum = F.sum(F.col("contribution_ratio") * lines)
    return snapshot.groupBy(*SECURITY_DAY_KEY).agg(
        F.sum(F.lit(lines)).alias("lot_count"),
        F.sum(F.when(F.col("data_risk"), lines).otherwise(0)).alias("risky_lots"),
        ratio_sum.alias("ratio_sum"),
        (F.abs(ratio_sum - 1) <= tolerance).alias("adds_up"),
        *(agg.alias(name) for name, agg in extra_aggs.items()),
    )


def check_summary_aggregates() -> list[Column]:
    """Return the aggregates that roll :func:`compute_security_checks` up into a snapshot's summary counts."""
    return [
        F.coalesce(F.sum("lot_count"), F.lit(0)).alias("snapshot_rows"),
        F.count("*").alias("securities"),
        F.coalesce(F.sum("risky_lots"), F.lit(0)).alias("risky_rows"),
        F.count_if(~F.col("adds_up")).alias("ratio_failures"),
    ]


def get_latest_deliveries(holdings: DataFrame) -> DataFrame:
    """Return the rows from each fund's latest run date."""
    latest_dates = holdings.groupBy("etf_ticker").agg(
        F.max("run_date").alias("run_date")
    )
    return join_lookup(holdings, latest_dates, FUND_DAY_KEY, "left_semi")


def forward_fill_holdings(
    holdings: DataFrame, deliveries: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Return each fund's holdings as of each of ``run_dates``, forward-filled from its most recent delivery.

    An empty delivery clears the fund's holdings, whereas a run without a delivery carries the previous rows forward.
    """
    next_delivery = F.lead("run_date").over(
        Window.partitionBy("etf_ticker").orderBy("run_date")
    )
    effective_dates = F.filter(
        F.lit(list(run_dates)).cast("array<date>"),
        lambda day: (day >= F.col("run_date"))
        & (F.isnull("next_delivery") | (day < F.col("next_delivery"))),
    )
    effective_deliveries = deliveries.withColumn(
        "next_delivery", next_delivery
    ).withColumn("held_on", F.explode(effective_dates))
    filled = join_lookup(
        holdings, effective_deliveries.select(*FUND_DAY_KEY, "held_on"), FUND_DAY_KEY
    )
    return filled.drop("run_date").withColumnRenamed("held_on", "run_date")
