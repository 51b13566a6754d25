"""Per-security time series analysis of the ledger.

The ledger has one row per date and ticker, so a ticker's window partition is bounded by the number of dates,
regardless of how many funds hold it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from basketwatch.functions.numbers import (
    finite_or_null,
    is_positive,
    median_of_sorted,
    positive_or_null,
    round_half_even,
)
from basketwatch.operators.calendar import with_calendar
from basketwatch.operators.ledger import LEDGER_KEY
from basketwatch.operators.signals import flow_signal


def ticker_history_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date."""
    return Window.partitionBy("holding_ticker").orderBy("day_no")


def compute_rolling_trends(ledger: DataFrame, window_size: int = 5) -> DataFrame:
    """Compute rolling metrics over ``window_size`` ledger dates. Gaps in a ticker's dates do not extend the window."""
    shares = finite_or_null("total_market_shares")
    priced_volume = F.when(is_positive("price"), positive_or_null("volume"))
    rolling_window = ticker_history_window().rangeBetween(1 - window_size, 0)
    return with_calendar(ledger, ledger, "record_date").select(
        *LEDGER_KEY,
        F.count("*").over(rolling_window).cast("int").alias("days_present"),
        F.avg(shares).over(rolling_window).alias("avg_shares"),
        F.avg(finite_or_null("volume")).over(rolling_window).alias("avg_volume"),
        (
            F.sum(priced_volume * F.col("price")).over(rolling_window)
            / F.sum(priced_volume).over(rolling_window)
        ).alias("weighted_price"),
        F.max(shares).over(ticker_history_window()).alias("peak_shares"),
    )


def build_ledger_steps(ledger: DataFrame) -> DataFrame:
    """Return one row per ticker and date where the ticker is held on both that date and the previous ledger date.

    Adds ``shares`` and the previous date's ``old_shares`` and ``old_price``. Non-positive prices
    become null.
    """
    held = with_calendar(
        ledger.filter(is_positive("total_market_shares")), ledger, "record_date"
    ).withColumns(
        {"shares": F.col("total_market_shares"), "price": positive_or_null("price")}
    )
    lag_cols = {
        f"old_{name}": F.lag(name).over(ticker_history_window())
        for name in ("day_no", "shares", "price")
    }
    return held.withColumns(lag_cols).filter(F.col("old_day_no") == F.col("day_no") - 1)


def find_accumulation_streaks(ledger: DataFrame, min_steps: int = 3) -> DataFrame:
    """Find streaks of consecutive increases (``buy``) or decreases (``sell``) in a ticker's total shares."""
    changes = build_ledger_steps(ledger).filter(F.col("shares") != F.col("old_shares"))
    is_buy = F.col("shares") > F.col("old_shares")
    buy_count, sell_count = (
        F.count_if(condition).over(ticker_history_window())
        for condition in (is_buy, ~is_buy)
    )
    # Gaps and islands: day_no and this running count rise together within a streak, so their difference identifies it.
    same_direction_count = F.when(is_buy, buy_count).otherwise(sell_count)
    return (
        changes.withColumns(
            {
                "direction": F.when(is_buy, "buy").otherwise("sell"),
                "streak": F.col("day_no") - same_direction_count,
            }
        )
        .groupBy("holding_ticker", "direction", "streak")
        .agg(
            F.min("previous_date").alias("start_date"),
            F.max("record_date").alias("end_date"),
            F.count("*").cast("int").alias("step_count"),
            (F.max_by("shares", "day_no") - F.min_by("old_shares", "day_no")).alias(
                "shares_change"
            ),
            (F.min("later_days") == 0).alias("is_open"),
        )
        .filter(F.col("step_count") >= min_steps)
        .select(
            "holding_ticker",
            "start_date",
            "end_date",
            "direction",
            "step_count",
            "shares_change",
            "is_open",
        )
    )


def compute_signal_forward_returns(ledger: DataFrame) -> DataFrame:
    """Aggregate the forward returns to the next ledger date by date and flow signal."""
    lead_cols = {
        f"next_{name}": F.lead(name).over(ticker_history_window())
        for name in ("day_no", "price")
    }
    share_change = F.col("shares") - F.col("old_shares")
    price_change = F.col("price") - F.col("old_price")
    forward_return = F.col("next_price") / F.col("price") - 1
    return (
        build_ledger_steps(ledger)
        .withColumns(lead_cols)
        .filter((F.col("next_day_no") == F.col("day_no") + 1) & (share_change != 0))
        .dropna(subset=["old_price", "price", "next_price"])
        .groupBy(
            "record_date", flow_signal(share_change, price_change).alias("flow_signal")
        )
        .agg(
            F.count("*").alias("cases"),
            round_half_even(F.avg(forward_return), 9).alias("avg_forward_return"),
            (F.count_if(forward_return > 0) / F.count("*")).alias("rise_rate"),
        )
    )


def find_split_candidates(ledger: DataFrame) -> DataFrame:
    """Find likely stock splits: large share changes that, unlike real trades, are offset by an inverse price change."""
    split_kind = F.when(F.col("share_ratio") > 1, "split").otherwise("reverse_split")
    splits = _get_priced_steps(ledger).filter("is_split")
    return splits.select(
        *LEDGER_KEY,
        "previous_date",
        split_kind.alias("kind"),
        "share_ratio",
        "price_ratio",
        "value_ratio",
    )


def estimate_split_factors(ledger: DataFrame) -> DataFrame:
    """Estimate new shares per old share for each :func:`find_split_candidates` row, as a multiple of 0.5 or 1 / n."""
    forward_factor = F.floor(2 * F.col("share_ratio") + 0.5) / 2
    reverse_factor = 1 / F.floor(F.col("old_shares") / F.col("shares") + 0.5)
    factor = F.when(F.col("share_ratio") > 1, forward_factor).otherwise(reverse_factor)
    return (
        _get_priced_steps(ledger)
        .filter("is_split")
        .select(*LEDGER_KEY, factor.alias("split_factor"))
    )


def compute_price_returns(ledger: DataFrame) -> DataFrame:
    """Compute ``price_return`` for every step with both prices, excluding :func:`find_split_candidates` rows."""
    non_split_steps = _get_priced_steps(ledger).filter(~F.col("is_split"))
    return non_split_steps.select(
        *LEDGER_KEY, (F.col("price_ratio") - 1).alias("price_return")
    )


def _get_priced_steps(ledger: DataFrame) -> DataFrame:
    share_ratio = F.col("shares") / F.col("old_shares")
    price_ratio = F.col("price") / F.col("old_price")
    value_ratio = share_ratio * price_ratio
    is_split = ((share_ratio >= 1.5) | (share_ratio <= 0.6)) & value_ratio.between(
        0.85, 1.15
    )
    ratio_cols = {
        "share_ratio": share_ratio,
        "price_ratio": price_ratio,
        "value_ratio": value_ratio,
        "is_split": is_split,
    }
    return (
        build_ledger_steps(ledger)
        .filter(price_ratio.isNotNull())
        .withColumns(ratio_cols)
    )


def find_unusual_flows(
    ledger: DataFrame,
    min_score: float = 10.0,
    min_steps: int = 10,
    min_mad: float = 1e-6,
) -> DataFrame:
    """Find log share changes more than ``min_score`` median absolute deviations (MAD) from the ticker's median."""
    log_change = F.log(F.col("shares") / F.col("old_shares"))
    changes = F.col("steps.log_change")
    median = F.col("center")
    mad = F.col("spread")
    score = F.when(mad >= min_mad, (F.col("log_change") - median) / mad)
    return (
        build_ledger_steps(ledger)
        .groupBy("holding_ticker")
        .agg(
            F.collect_list(
                F.struct("record_date", log_change.alias("log_change"))
            ).alias("steps")
        )
        .filter(F.size("steps") >= min_steps)
        .withColumn("center", median_of_sorted(F.sort_array(changes)))
        .withColumn(
            "deviations",
            F.sort_array(F.transform(changes, lambda change: F.abs(change - median))),
        )
        .withColumn("spread", median_of_sorted("deviations"))
        .select("holding_ticker", median, mad, F.inline("steps"))
        .filter(F.abs(score) > min_score)
        .select(*LEDGER_KEY, "log_change", mad, score.alias("score"))
    )
