"""Derive fund trades and turnover by comparing snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketwatch import rules
from basketwatch.functions.numbers import (
    null_to_zero,
    positive_or_null,
    round_half_even,
)
from basketwatch.operators.calendar import (
    DatePair,
    explode_comparison_sides,
    explode_comparison_sides_for_pairs,
)
from basketwatch.operators.skew import (
    join_lookup,
    compute_group_medians,
    top_n_per_group,
)
from basketwatch.operators.snapshots import FUND_DAY_KEY, SECURITY_DAY_KEY

POSITION_KEY = ["etf_ticker", "holding_ticker"]
POSITION_DAY_KEY = ["run_date", *POSITION_KEY]


def compare_sides(df: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Compute each key's newer and older share totals, split by ``is_newer``, and their delta. A missing side is 0.

    A single conditional aggregation avoids two aggregations and a full outer join.
    """
    is_newer = F.col("is_newer")
    shares = F.col("shares")
    shares_today = null_to_zero(F.sum(F.when(is_newer, shares)))
    shares_prev = null_to_zero(F.sum(F.when(~is_newer, shares)))
    return df.groupBy(*keys).agg(
        shares_today.alias("shares_today"),
        shares_prev.alias("shares_prev"),
        round_half_even(shares_today - shares_prev, rules.SHARE_DECIMALS).alias(
            "delta_shares"
        ),
        *extra_aggs,
    )


def compute_position_changes(
    lots: DataFrame, date_pairs: Sequence[DatePair]
) -> DataFrame:
    """Return the positions opened, closed or resized between each pair of run dates, keyed by the newer date."""
    return compare_sides(
        explode_comparison_sides_for_pairs(lots, date_pairs), POSITION_DAY_KEY
    ).filter(F.col("delta_shares") != 0)


def with_market_value_delta(changes: DataFrame, prices: DataFrame) -> DataFrame:
    """Add each change's ``price`` on its run date and its ``market_value_delta``, which is 0 without a price."""
    priced = join_lookup(
        changes, prices.select(*SECURITY_DAY_KEY, "price"), SECURITY_DAY_KEY, "left"
    )
    value_delta = null_to_zero(F.col("delta_shares") * F.col("price")) + 0.0
    return priced.select(
        *changes.columns, "price", value_delta.alias("market_value_delta")
    )


def get_largest_movers(changes: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` funds by shares traded per ticker, with their fraction of its gross traded shares."""
    abs_delta = F.abs("delta_shares")
    totals = changes.groupBy("holding_ticker").agg(
        round_half_even(F.sum("delta_shares"), rules.SHARE_DECIMALS).alias(
            "net_shares"
        ),
        F.sum(abs_delta).alias("gross_shares"),
    )
    movers = top_n_per_group(
        changes, ["holding_ticker"], [abs_delta.desc(), "etf_ticker"], n
    )
    return movers.join(totals, "holding_ticker").select(
        "holding_ticker",
        "rank",
        "etf_ticker",
        "delta_shares",
        "net_shares",
        (abs_delta / F.col("gross_shares")).alias("gross_ratio"),
    )


def find_active_trades(
    lots: DataFrame,
    date_pair: DatePair,
    min_shares: float = 1.0,
    min_fraction: float = 0.01,
) -> DataFrame:
    """Find share changes that are not explained by fund inflows or outflows.

    Flows scale all of a fund's positions proportionally, so they are estimated from its median position growth.
    """
    shares_today = F.col("shares_today")
    shares_prev = F.col("shares_prev")
    positions = compare_sides(
        explode_comparison_sides_for_pairs(lots, [date_pair]), POSITION_KEY
    )
    growth = positions.withColumn(
        "growth", F.when(shares_today > 0, F.try_divide(shares_today, shares_prev))
    )
    expected_shares = shares_prev * F.col("flow_factor")
    noise_threshold = round_half_even(
        F.greatest(F.lit(min_shares), min_fraction * expected_shares),
        rules.SHARE_DECIMALS,
    )
    return (
        join_lookup(
            positions,
            compute_group_medians(growth, ["etf_ticker"], "growth", "flow_factor"),
            ["etf_ticker"],
        )
        .filter(
            round_half_even(F.abs(shares_today - expected_shares), rules.SHARE_DECIMALS)
            > noise_threshold
        )
        .select(
            *POSITION_KEY,
            shares_prev,
            shares_today,
            "flow_factor",
            (shares_today - expected_shares).alias("active_shares"),
        )
    )


def with_fund_calendar(fund_days: DataFrame) -> DataFrame:
    """Add ``day_no``, ``previous_date`` and ``next_date`` per fund. Expects one row per fund and run date."""
    fund_window = Window.partitionBy("etf_ticker").orderBy("run_date")
    return fund_days.withColumns(
        {
            "day_no": F.row_number().over(fund_window),
            "previous_date": F.lag("run_date").over(fund_window),
            "next_date": F.lead("run_date").over(fund_window),
        }
    )


def compute_fund_turnover(lots: DataFrame) -> DataFrame:
    """Compute each fund's turnover and position change counts between its consecutive snapshots."""
    value = positive_or_null("market_value")
    fund_days = with_fund_calendar(
        lots.groupBy(*FUND_DAY_KEY).agg(F.sum(value).alias("fund_value"))
    )
    weighted_lots = join_lookup(lots, fund_days, FUND_DAY_KEY).withColumn(
        "weight", value / F.col("fund_value")
    )
    period_key = ["etf_ticker", "run_date", "previous_date"]
    positions = compare_sides(
        explode_comparison_sides(weighted_lots, "run_date"),
        [*period_key, "holding_ticker"],
        F.sum(F.when(F.col("is_newer"), F.col("weight"))).alias("weight_today"),
        F.sum(F.when(~F.col("is_newer"), F.col("weight"))).alias("weight_prev"),
    )
    is_entry = F.col("shares_prev") == 0
    is_exit = F.col("shares_today") == 0
    delta = F.col("delta_shares")
    is_retained = ~is_entry & ~is_exit
    has_both_weights = (F.count("weight_today") > 0) & (F.count("weight_prev") > 0)
    gross_weight_change = F.sum(
        F.abs(null_to_zero("weight_today") - null_to_zero("weight_prev"))
    )
    return positions.groupBy(*period_key).agg(
        F.count_if(is_entry).alias("entered"),
        F.count_if(is_exit).alias("exited"),
        F.count_if(is_retained & (delta > 0)).alias("increased"),
        F.count_if(is_retained & (delta < 0)).alias("decreased"),
        F.count_if(is_retained & (delta == 0)).alias("unchanged"),
        F.when(has_both_weights, round_half_even(gross_weight_change / 2, 6)).alias(
            "turnover"
        ),
    )


def filter_latest_two_dates_per_fund(df: DataFrame) -> DataFrame:
    """Keep the rows from each fund's two latest run dates, adding those dates as ``newer_date`` and ``older_date``."""
    fund_days = df.select(*FUND_DAY_KEY).distinct()
    latest_dates = (
        top_n_per_group(fund_days, ["etf_ticker"], [F.desc("run_date")], 2)
        .groupBy("etf_ticker")
        .agg(
            F.max("run_date").alias("newer_date"), F.min("run_date").alias("older_date")
        )
    )
    return join_lookup(df, latest_dates, ["etf_ticker"]).filter(
        F.col("run_date") >= F.col("older_date")
    )


def get_latest_trades(df: DataFrame) -> DataFrame:
    """Return each fund's position changes between its two latest run dates, skipping funds with only one."""
    sides = (
        filter_latest_two_dates_per_fund(df)
        .filter(F.col("older_date") < F.col("newer_date"))
        .withColumn("is_newer", F.col("run_date") == F.col("newer_date"))
    )
    changes = compare_sides(sides, [*POSITION_KEY, "newer_date", "older_date"]).filter(
        F.col("delta_shares") != 0
    )
    return changes.withColumnsRenamed(
        {"newer_date": "run_date", "older_date": "previous_date"}
    )
