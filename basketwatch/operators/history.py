"""Fund positions as a type 2 slowly changing dimension (SCD2), for point-in-time lookups of holdings.

Each date on which a fund had lots is also stored as a marker version with a null ``holding_ticker``. Markers
record the dates on which nothing changed, so late-arriving dates can be merged in the right place.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketwatch import rules
from basketwatch.functions.numbers import round_half_even
from basketwatch.operators.skew import join_lookup
from basketwatch.operators.snapshots import FUND_DAY_KEY, to_positions
from basketwatch.operators.trading import POSITION_KEY, with_fund_calendar

# Sentinel end date for current versions. Versions are stored by end date, so merging a date only reads
# and rewrites those that end on or after it, never older history.
OPEN_END_DATE = date(9999, 12, 31)


def is_fund_day_marker() -> Column:
    """Return whether a version is a marker for a fund's run date rather than a position."""
    return F.isnull("holding_ticker")


def merge_versions(versions: DataFrame, lots: DataFrame) -> DataFrame:
    """Merge the run dates of ``lots`` into the ``versions`` that end on or after the earliest of those dates.

    A fund that misses a run keeps its versions. A date may precede or replace one that was already merged, so the
    merge is order-independent and idempotent.
    """
    merged_days = versions.select(
        F.col("last_seen").alias("run_date"), "etf_ticker", F.lit(False).alias("is_new")
    )
    days = merged_days.union(lots.select(*FUND_DAY_KEY, F.lit(True))).groupBy(
        *FUND_DAY_KEY
    )
    days = with_fund_calendar(days.agg(F.max("is_new").alias("is_new"))).withColumns(
        {
            "valid_to": F.coalesce("next_date", F.lit(OPEN_END_DATE)),
            "last_seen": F.col("run_date"),
        }
    )

    # Expand each version to one row per merged date it covers. The fund's first date keeps the original valid_from.
    existing_days = days.filter(~F.col("is_new")).groupBy("etf_ticker")
    calendars = existing_days.agg(
        F.collect_list(F.struct("run_date", "day_no", "valid_to")).alias("days")
    )
    covered_days = F.filter(
        "days",
        lambda day: day.run_date.between(F.col("valid_from"), F.col("last_seen")),
    )
    existing_positions = (
        join_lookup(versions.filter(~is_fund_day_marker()), calendars, ["etf_ticker"])
        .select(*POSITION_KEY, "shares", "valid_from", F.inline(covered_days))
        .withColumn(
            "valid_from",
            F.when(F.col("day_no") == 1, F.col("valid_from")).otherwise(
                F.col("run_date")
            ),
        )
    )
    new_positions = join_lookup(to_positions(lots), days, FUND_DAY_KEY).withColumns(
        {
            "shares": round_half_even("shares", rules.SHARE_DECIMALS),
            "valid_from": F.col("run_date"),
        }
    )
    columns = [*POSITION_KEY, "shares", "valid_from", "run_date", "valid_to", "day_no"]
    same_shares_window = Window.partitionBy(*POSITION_KEY, "shares").orderBy("day_no")
    position_versions = (
        existing_positions.select(*columns)
        .unionByName(new_positions.select(*columns))
        .withColumn(
            "stretch", F.col("day_no") - F.row_number().over(same_shares_window)
        )
        .groupBy(*POSITION_KEY, "shares", "stretch")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("valid_to").alias("valid_to"),
            F.max("run_date").alias("last_seen"),
        )
    )
    fund_day_markers = days.select(
        "etf_ticker", F.col("run_date").alias("valid_from"), "valid_to", "last_seen"
    )
    return position_versions.drop("stretch").unionByName(
        fund_day_markers, allowMissingColumns=True
    )


def format_position_versions(versions: DataFrame) -> DataFrame:
    """Format position versions for consumers: open versions get a null ``valid_to`` and a true ``is_current``."""
    is_open = F.col("valid_to") == OPEN_END_DATE
    return versions.filter(~is_fund_day_marker()).select(
        *POSITION_KEY,
        "valid_from",
        F.when(~is_open, F.col("valid_to")).alias("valid_to"),
        "shares",
        is_open.alias("is_current"),
    )


def get_versions_as_of(versions: DataFrame, as_of_date: date) -> DataFrame:
    """Return the stored position versions valid on ``as_of_date``. Versions that closed earlier are not read."""
    return _filter_valid_on(versions, as_of_date).filter(~is_fund_day_marker())


def get_positions_as_of(versions: DataFrame, as_of_date: date) -> DataFrame:
    """Return each fund's positions on ``as_of_date``, with the ``snapshot_date`` of its latest run up to that date."""
    snapshots = (
        _filter_valid_on(versions, as_of_date)
        .filter(is_fund_day_marker())
        .select("etf_ticker", "last_seen")
    )
    return join_lookup(
        format_position_versions(get_versions_as_of(versions, as_of_date)),
        snapshots,
        ["etf_ticker"],
    ).select(
        *POSITION_KEY,
        F.lit(as_of_date).alias("held_on"),
        F.col("last_seen").alias("snapshot_date"),
        *("shares", "valid_from", "valid_to"),
    )


def get_positions_as_of_from_lots(lots: DataFrame, as_of_date: date) -> DataFrame:
    """Like :func:`get_positions_as_of`, but from lots. History is only rebuilt for positions held on that date."""
    valid_to = F.coalesce("next_date", F.lit(OPEN_END_DATE))
    days = with_fund_calendar(lots.select(*FUND_DAY_KEY).distinct()).withColumn(
        "valid_to", valid_to
    )
    covers_date = (F.col("run_date") <= as_of_date) & (F.col("valid_to") > as_of_date)
    held_keys = join_lookup(
        lots.filter(F.col("run_date") <= as_of_date),
        days.filter(covers_date),
        FUND_DAY_KEY,
        "semi",
    ).select(*POSITION_KEY)
    positions = join_lookup(
        to_positions(lots.join(held_keys, list(POSITION_KEY), "semi")),
        days,
        FUND_DAY_KEY,
    )
    same_shares_window = Window.partitionBy(*POSITION_KEY, "shares").orderBy("day_no")
    return (
        positions.withColumn("shares", round_half_even("shares", rules.SHARE_DECIMALS))
        .withColumn(
            "stretch", F.col("day_no") - F.row_number().over(same_shares_window)
        )
        .groupBy(*POSITION_KEY, "shares", "stretch")
        .agg(
            F.max(F.when(covers_date, F.col("run_date"))).alias("snapshot_date"),
            F.min("run_date").alias("valid_from"),
            F.nullif(F.max("valid_to"), F.lit(OPEN_END_DATE)).alias("valid_to"),
        )
        .dropna(subset="snapshot_date")
        .select(
            *POSITION_KEY,
            F.lit(as_of_date).alias("held_on"),
            "snapshot_date",
            "shares",
            "valid_from",
            "valid_to",
        )
    )


def _filter_valid_on(versions: DataFrame, as_of_date: date) -> DataFrame:
    return versions.filter(
        (F.col("valid_from") <= as_of_date) & (F.col("valid_to") > as_of_date)
    )
