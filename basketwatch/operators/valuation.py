"""Mark-to-market fund analytics: value attribution, tracking difference and price risk."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketwatch.functions.numbers import is_positive, null_to_zero, round_half_even
from basketwatch.operators.calendar import get_distinct_dates, explode_comparison_sides
from basketwatch.operators.pricing import attach_quotes
from basketwatch.operators.skew import join_lookup
from basketwatch.operators.snapshots import FUND_DAY_KEY
from basketwatch.operators.trading import compare_sides, with_fund_calendar
from basketwatch.session import materialize_columnar


def compute_value_attribution(lots: DataFrame, quotes: DataFrame) -> DataFrame:
    """Attribute each fund's change in value between its consecutive snapshots to price moves, buys and sales.

    Only securities with a price on both dates are included.
    """
    period_key = ["etf_ticker", "run_date", "previous_date"]
    lots_with_calendar = join_lookup(
        lots, with_fund_calendar(lots.select(*FUND_DAY_KEY).distinct()), FUND_DAY_KEY
    )
    changes = compare_sides(
        explode_comparison_sides(lots_with_calendar, "run_date"),
        [*period_key, "holding_ticker"],
    )
    keyed_by_previous_date = changes.withColumns(
        {"newer_date": F.col("run_date"), "run_date": F.col("previous_date")}
    )
    with_old_price = attach_quotes(keyed_by_previous_date, quotes).withColumns(
        {"run_date": F.col("newer_date"), "old_price": F.col("price")}
    )

    def sum_value(shares: Column, price_col: str = "price") -> Column:
        return null_to_zero(
            F.sum(
                F.when(
                    is_positive("price") & is_positive("old_price"),
                    shares * F.col(price_col),
                )
            )
        )

    delta = F.col("delta_shares")
    return (
        attach_quotes(with_old_price, quotes)
        .groupBy(*period_key)
        .agg(
            sum_value(F.col("shares_prev"), "old_price").alias("start_value"),
            sum_value(F.col("shares_prev")).alias("repriced_value"),
            sum_value(F.when(delta > 0, delta)).alias("bought_value"),
            sum_value(F.when(delta < 0, -delta)).alias("sold_value"),
            sum_value(F.col("shares_today")).alias("end_value"),
        )
    )


def compute_tracking_differences(
    attribution: DataFrame, families: DataFrame, decimals: int = 9
) -> DataFrame:
    """Compare each fund's price return in each period with the mean return of its family.

    Only returns over the same two dates are compared, so a fund that skipped a run may have no peers for that period.
    """
    group_cols = ["family_id", "run_date", "previous_date"]
    fund_return = F.col("repriced_value") / F.col("start_value") - 1
    valued_funds = attribution.filter(F.col("start_value") > 0).join(
        families, "etf_ticker"
    )
    returns = materialize_columnar(
        valued_funds.select("etf_ticker", *group_cols, fund_return.alias("fund_return"))
    )
    family_means = returns.groupBy(*group_cols).agg(
        F.count("*").alias("member_count"), F.avg("fund_return").alias("family_return")
    )
    difference = F.col("fund_return") - F.col("family_return")
    metrics = {
        "fund_return": F.col("fund_return"),
        "family_return": F.col("family_return"),
        "tracking_difference": difference,
        "cumulative_difference": F.sum(difference).over(
            Window.partitionBy("etf_ticker").orderBy("run_date")
        ),
    }
    return join_lookup(returns, family_means, group_cols).select(
        *("etf_ticker", "run_date", "previous_date", "family_id", "member_count"),
        *(
            round_half_even(metric, decimals).alias(name)
            for name, metric in metrics.items()
        ),
    )


def compute_price_risk(
    positions: DataFrame, price_returns: DataFrame, tail_quantile: float = 0.05
) -> DataFrame:
    """Compute fund risk by historical simulation, applying ``price_returns`` to a single date's valued positions.

    Each date is a scenario; with fewer than two, the result is empty. ``tail_return`` is the exact, linearly
    interpolated ``tail_quantile``. The per-security and per-fund return arrays are bounded by the number of dates.
    """
    scenario_count = len(get_distinct_dates(price_returns, "record_date"))
    value = F.col("value")
    dated_return = F.struct("record_date", "price_return")
    return_histories = price_returns.groupBy("holding_ticker").agg(
        F.collect_list(dated_return).alias("moves")
    )
    scenario_gains = (
        join_lookup(positions, return_histories, ["holding_ticker"])
        .select("etf_ticker", value, F.inline("moves"))
        .groupBy("etf_ticker", "record_date")
        .agg(
            F.sum(value).alias("covered"),
            F.sum(value * F.col("price_return")).alias("gain"),
        )
        .groupBy("etf_ticker")
        .agg(F.sum("covered").alias("covered"), F.collect_list("gain").alias("gains"))
    )
    funds = (
        positions.groupBy("etf_ticker")
        .agg(F.sum(value).alias("value"))
        .join(scenario_gains, "etf_ticker", "left")
    )
    scenario_returns = F.transform(
        F.coalesce("gains", F.array()), lambda gain: gain / value
    )
    zero_padding = F.array_repeat(
        F.lit(0.0), scenario_count - null_to_zero(F.array_size("gains"))
    )
    mean = F.aggregate("returns", F.lit(0.0), lambda acc, x: acc + x) / F.size(
        "returns"
    )
    sum_of_squares = F.aggregate(
        "returns", F.lit(0.0), lambda acc, x: acc + (x - F.col("mean")) ** 2
    )
    fraction, lower_index = math.modf(tail_quantile * (scenario_count - 1))
    lower, upper = (
        F.get("returns", min(int(lower_index) + offset, scenario_count - 1))
        for offset in (0, 1)
    )
    return (
        funds.filter(F.lit(scenario_count >= 2))
        .withColumn("returns", F.sort_array(F.concat(scenario_returns, zero_padding)))
        .withColumn("mean", F.explode(F.array(mean)))
        .select(
            "etf_ticker",
            (null_to_zero("covered") / value / F.size("returns")).alias(
                "covered_weight"
            ),
            F.sqrt(sum_of_squares / (F.size("returns") - 1)).alias("volatility"),
            F.get("returns", 0).alias("worst_return"),
            (lower + fraction * (upper - lower)).alias("tail_return"),
        )
    )
