"""Data freshness checks for each fund's file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketwatch import rules
from basketwatch.functions.dates import previous_weekday
from basketwatch.operators.calendar import with_calendar


def freshness_status() -> Column:
    """Classify ``file_date`` against the expected date, which is the weekday before ``run_date``."""
    file_date = F.col("file_date")
    expected_date = previous_weekday("run_date")
    return (
        F.when(file_date.isNull(), "unknown")
        .when(file_date < expected_date, "stale")
        .when(file_date > expected_date, "anomalous")
        .otherwise("fresh")
    )


def get_last_file_per_fund(files: DataFrame) -> DataFrame:
    """Return one ``path`` and ``file_date`` per run date and fund, keeping the file whose path sorts last."""
    last_files = files.groupBy("run_date", "etf_ticker").agg(
        F.max(F.struct("path", "file_date")).alias("file")
    )
    return last_files.select("run_date", "etf_ticker", "file.*")


def assign_file_status(outcomes: DataFrame) -> DataFrame:
    """Assign a status to each file. An unusable file gets its ``problem`` as the status and a null expected date."""
    return outcomes.select(
        "path",
        "run_date",
        "etf_ticker",
        "file_date",
        F.when(F.col("problem").isNull(), previous_weekday("run_date")).alias(
            "expected_date"
        ),
        F.coalesce("problem", freshness_status()).alias("status"),
        "row_count",
    )


def status_sort_key() -> Column:
    """Return a sort key that puts the statuses that need attention first."""
    return F.array_position(F.lit(list(rules.STATUS_ORDER)), F.col("status"))


def build_freshness_scorecard(file_log: DataFrame) -> DataFrame:
    """Summarize each fund's freshness across all runs: counts by status, missed runs and longest stale streak."""
    runs = with_calendar(
        get_last_file_per_fund(file_log), file_log, "run_date"
    ).withColumn("status", freshness_status())
    status, run_no = F.col("status"), F.col("run_no")
    # There is one row per fund and run date, so each window partition is bounded by the number of run dates.
    fund_window = Window.partitionBy("etf_ticker").orderBy("run_date")
    streaks = runs.withColumn("run_no", F.row_number().over(fund_window)).withColumn(
        "stale_streak",
        run_no
        - F.max(F.when(status != "stale", run_no).otherwise(0)).over(fund_window),
    )
    return streaks.groupBy("etf_ticker").agg(
        F.count("*").alias("runs"),
        *(
            F.count_if(status == name).alias(f"{name}_runs")
            for name in ("fresh", "stale", "anomalous", "unknown")
        ),
        (F.max("later_days") + 1 - F.count("*")).alias("missed_runs"),
        F.max("stale_streak").cast("bigint").alias("longest_stale_streak"),
        F.max("run_date").alias("last_run_date"),
        F.max_by(status, "run_date").alias("last_status"),
    )
