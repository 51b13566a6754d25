"""Data quality checks on holdings: counts, staleness, coverage, outliers, weights and names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwatch import rules
from basketwatch.functions.numbers import (
    finite_or_null,
    is_positive,
    null_to_zero,
    positive_or_null,
    round_half_even,
)
from basketwatch.functions.text import (
    normal_ticker,
    null_to_empty,
    strip,
    empty_to_null,
)
from basketwatch.operators.calendar import explode_comparison_sides, with_calendar
from basketwatch.operators.pricing import attach_quotes
from basketwatch.operators.skew import join_lookup, compute_group_medians
from basketwatch.operators.snapshots import (
    FUND_DAY_KEY,
    SECURITY_DAY_KEY,
    check_summary_aggregates,
    score_snapshot,
    compute_security_checks,
)
from basketwatch.operators.trading import POSITION_KEY, compare_sides
from basketwatch.session import materialize_columnar


def build_run_summary(holdings: DataFrame, file_log: DataFrame) -> DataFrame:
    """Return each run date's counts and consistency checks as ``metric`` and ``value`` rows, including zeros.

    The holdings are scanned once and pre-aggregated into a row count (``lines``) per position and share quantity.
    """
    shares = F.col("shares")
    line_count = F.col("lines")
    ticker = F.when(
        is_positive(shares), null_to_empty(normal_ticker("holding_ticker"))
    ).alias("holding_ticker")
    aggregated = holdings.groupBy(
        *FUND_DAY_KEY, ticker, positive_or_null(shares).alias("shares")
    ).agg(F.count("*").alias("lines"))
    aggregated = materialize_columnar(aggregated)
    lots = aggregated.dropna(subset="shares")
    is_lot = shares.isNotNull()
    input_counts = aggregated.groupBy("run_date").agg(
        F.sum(line_count).alias("input_rows"),
        F.sum(F.when(~is_lot, line_count)).alias("dropped_rows"),
        F.sum(F.when(is_lot, line_count)).alias("snapshot_rows"),
        F.count_distinct(F.when(is_lot, F.col("etf_ticker"))).alias("funds"),
    )
    checks = compute_security_checks(
        score_snapshot(lots, file_log, lines=line_count), lines=line_count
    )
    checks = (
        checks.groupBy("run_date")
        .agg(*check_summary_aggregates())
        .drop("snapshot_rows")
    )
    comparison_sides = explode_comparison_sides(
        with_calendar(
            lots.withColumn("shares", shares * line_count), aggregated, "run_date"
        ),
        "run_date",
    )
    change_counts = (
        compare_sides(comparison_sides, ["run_date", *POSITION_KEY])
        .groupBy("run_date")
        .agg(F.count_if(F.col("delta_shares") != 0).alias("position_changes"))
    )
    summary = (
        input_counts.join(checks, "run_date", "left")
        .join(change_counts, "run_date", "left")
        .fillna(0)
    )
    return summary.unpivot("run_date", None, "metric", "value")


def compute_stale_exposure(
    snapshots: DataFrame, min_lag_days: int = rules.STALE_LAG_THRESHOLD
) -> DataFrame:
    """Compute how many of each ticker's shares come from stale or undated files, per run date."""
    total_shares = F.max("total_market_shares")
    stale_shares = F.sum("shares")
    return (
        snapshots.filter(F.col("days_lag") >= min_lag_days)
        .groupBy(*SECURITY_DAY_KEY)
        .agg(
            total_shares.alias("total_shares"),
            stale_shares.alias("stale_shares"),
            (stale_shares / total_shares).alias("stale_ratio"),
            F.count_distinct("etf_ticker").alias("stale_funds"),
            F.count_if("data_risk").alias("risky_lots"),
        )
    )


def compute_quote_coverage(lots: DataFrame, quotes: DataFrame) -> DataFrame:
    """Count the priced lots and sum the reported value of the unpriced lots, per run date and fund."""
    return (
        attach_quotes(lots, quotes)
        .groupBy(*FUND_DAY_KEY, "quote_date")
        .agg(
            F.count("*").alias("lot_count"),
            F.count("price").alias("priced_lots"),
            null_to_zero(
                F.sum(F.when(F.col("price").isNull(), positive_or_null("market_value")))
            ).alias("unpriced_value"),
        )
    )


def find_implied_price_outliers(
    lots: DataFrame, min_ratio: float = 0.8, max_ratio: float = 1.25, min_funds: int = 3
) -> DataFrame:
    """Find lots whose implied price is far from the median across funds, e.g. due to a wrong unit or currency."""
    priced_lots = lots.filter(F.col("market_value") > 0).withColumn(
        "implied_price", F.col("market_value") / F.col("shares")
    )
    median_prices = (
        priced_lots.groupBy(*SECURITY_DAY_KEY)
        .agg(F.count_distinct("etf_ticker").alias("fund_count"))
        .filter(F.col("fund_count") >= min_funds)
        .join(
            compute_group_medians(
                priced_lots, SECURITY_DAY_KEY, "implied_price", "median_price"
            ),
            SECURITY_DAY_KEY,
        )
    )
    ratio = F.try_divide("implied_price", "median_price")
    return (
        join_lookup(priced_lots, median_prices, SECURITY_DAY_KEY)
        .filter(~ratio.between(min_ratio, max_ratio))
        .select(
            *FUND_DAY_KEY,
            "row_no",
            "holding_ticker",
            "implied_price",
            "median_price",
            ratio.alias("price_ratio"),
            "fund_count",
        )
    )


def check_weight_totals(holdings: DataFrame) -> DataFrame:
    """Check whether each fund's weights sum to about 100, or to about 1 when reported as fractions."""
    weight = finite_or_null("weight_percent")
    weight_total = F.col("weight_total")
    verdict = (
        F.when(weight_total.isNull(), "missing")
        .when(weight_total.between(95, 105), "ok")
        .when(weight_total.between(0.95, 1.05), "fraction")
        .when(weight_total < 95, "low")
        .otherwise("high")
    )
    totals = holdings.groupBy(*FUND_DAY_KEY).agg(
        F.count("*").alias("row_count"),
        F.count(weight).alias("weighted_rows"),
        round_half_even(F.sum(weight), 4).alias("weight_total"),
    )
    return totals.withColumn("verdict", verdict)


def build_name_master(lots: DataFrame) -> DataFrame:
    """Select one display name per ticker: the spelling used by the most funds."""
    # Strip names after the first aggregation, which has already deduplicated them across run dates.
    names_by_fund = lots.groupBy(*POSITION_KEY, "holding_name").agg(
        F.min("run_date").alias("first_seen"), F.max("run_date").alias("last_seen")
    )
    date_range_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    spellings = names_by_fund.groupBy(
        "holding_ticker", empty_to_null(strip("holding_name")).alias("spelling")
    ).agg(F.count_distinct("etf_ticker").alias("funds"), *date_range_aggs)
    has_name = F.col("spelling").isNotNull()
    return spellings.groupBy("holding_ticker").agg(
        F.min(F.when(has_name, F.struct(-F.col("funds"), "spelling")))[
            "spelling"
        ].alias("best_name"),
        null_to_zero(F.max(F.when(has_name, F.col("funds")))).alias("best_name_funds"),
        F.count("spelling").alias("spelling_count"),
        *date_range_aggs,
    )
