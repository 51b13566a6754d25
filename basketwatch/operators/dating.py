"""Infer the pricing date of a fund's file by matching its reported valuations to closing prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwatch.functions.numbers import is_positive, round_half_even
from basketwatch.operators.freshness import get_last_file_per_fund
from basketwatch.operators.skew import join_lookup
from basketwatch.operators.snapshots import FUND_DAY_KEY

_RATIO_DECIMALS = 6


def infer_price_dates(
    lots: DataFrame, quotes: DataFrame, file_log: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """For each run date and fund, return the ``price_date`` whose closing prices best match the lots' reported values.

    A date is a candidate if more than half of the lots quoted on it have an implied price within ``tolerance`` of the
    close. The candidate with the most matches is selected; ties prefer the file's ``as_of_date``, then the latest
    date. ``verdict`` reports how ``price_date`` compares with ``as_of_date``.
    """
    as_of_dates = get_last_file_per_fund(file_log).select(
        *FUND_DAY_KEY, F.col("file_date").alias("as_of_date")
    )
    fund_days = (
        lots.select(*FUND_DAY_KEY).distinct().join(as_of_dates, FUND_DAY_KEY, "left")
    )
    is_as_of_date = F.col("price_date").eqNullSafe(F.col("as_of_date"))
    best_candidate = F.max(
        F.struct(
            "matched_lots",
            is_as_of_date.alias("is_stated"),
            "price_date",
            "compared_lots",
        )
    )
    verdict = (
        F.when(F.isnull("best.price_date"), "undetermined")
        .when(F.isnull("as_of_date"), "recovered")
        .when(F.col("best.is_stated"), "confirmed")
        .otherwise("differs")
    )
    return (
        fund_days.join(
            _find_candidate_dates(lots, quotes, tolerance), FUND_DAY_KEY, "left"
        )
        .groupBy(*FUND_DAY_KEY, "as_of_date")
        .agg(best_candidate.alias("best"))
        .withColumn("verdict", verdict)
        .select(
            *FUND_DAY_KEY,
            "as_of_date",
            "best.price_date",
            "best.compared_lots",
            "best.matched_lots",
            "verdict",
        )
    )


def _find_candidate_dates(
    lots: DataFrame, quotes: DataFrame, tolerance: float
) -> DataFrame:
    """For each run date and fund, return the dates on which most quoted lots match the closing price.

    Each ticker's closes are collected into one array, bounded by the number of dates, and exploded after the join.
    This avoids shuffling one row per lot and date.
    """
    closing_prices = (
        quotes.filter(is_positive("price"))
        .groupBy(F.col("ticker").alias("holding_ticker"))
        .agg(
            F.collect_set(
                F.struct(F.col("quote_date").alias("price_date"), "price")
            ).alias("closes")
        )
    )
    price_ratio = round_half_even(
        F.col("market_value") / F.col("shares") / F.col("price"), _RATIO_DECIMALS
    )
    is_match = price_ratio.between(
        round(1 - tolerance, _RATIO_DECIMALS), round(1 + tolerance, _RATIO_DECIMALS)
    )
    return (
        join_lookup(
            lots.filter(is_positive("market_value")), closing_prices, ["holding_ticker"]
        )
        .select(*FUND_DAY_KEY, "market_value", "shares", F.inline("closes"))
        .filter(F.col("price_date") <= F.col("run_date"))
        .groupBy(*FUND_DAY_KEY, "price_date")
        .agg(
            F.count("*").alias("compared_lots"),
            F.count_if(is_match).alias("matched_lots"),
        )
        .filter(2 * F.col("matched_lots") > F.col("compared_lots"))
    )
