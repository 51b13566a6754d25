"""Approximate aggregations using fixed-size, mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwatch.functions.dates import week_start
from basketwatch.operators.snapshots import SECURITY_DAY_KEY

# 2 ** 14 registers give a standard error of 0.8%. Low-cardinality sketches stay small and nearly exact.
_SKETCH_BITS = 14

# Limits the rank error of a quantile to 1/10,000 of the number of values.
_QUANTILE_ACCURACY = 10_000


def build_holder_sketches(lots: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the funds that hold each ticker on each run date."""
    return lots.groupBy(*SECURITY_DAY_KEY).agg(
        F.hll_sketch_agg(F.xxhash64("etf_ticker"), _SKETCH_BITS).alias("sketch")
    )


def estimate_holder_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct holders per ticker for each week (keyed by its Monday) and across ``all`` dates."""
    period = F.explode(F.array(week_start("run_date").cast("string"), F.lit("all")))
    return (
        sketches.withColumn("period", period)
        .groupBy("holding_ticker", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("holder_estimate"))
    )


def estimate_lot_value_quantiles(
    lots: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate percentiles of the reported lot values for each run date."""
    estimates = F.percentile_approx(
        "market_value",
        [percentile / 100 for percentile in percentiles],
        _QUANTILE_ACCURACY,
    )
    return (
        lots.filter(F.col("market_value").isNotNull())
        .groupBy("run_date")
        .agg(
            F.count("*").alias("lot_count"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select(
            "run_date",
            "lot_count",
            F.explode("estimates").alias("percentile", "value_estimate"),
        )
        .select("run_date", "percentile", "lot_count", "value_estimate")
    )
