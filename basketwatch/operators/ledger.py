"""The ledger of total shares held across all funds, and its changes between dates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketwatch import rules
from basketwatch.functions.dates import previous_weekday
from basketwatch.functions.numbers import (
    finite_or_null,
    null_to_zero,
    format_percent,
    relative_change,
    round_half_even,
    stable_sum,
)
from basketwatch.functions.text import normal_ticker
from basketwatch.operators.calendar import (
    DatePair,
    explode_comparison_sides,
    explode_comparison_sides_for_pairs,
    with_calendar,
)
from basketwatch.operators.freshness import get_last_file_per_fund
from basketwatch.operators.pricing import attach_quotes
from basketwatch.operators.skew import join_lookup, top_n_rows
from basketwatch.operators.snapshots import FUND_DAY_KEY, SECURITY_DAY_KEY, to_positions
from basketwatch.schemas import QUOTE_COLUMNS

LEDGER_KEY = ["record_date", "holding_ticker"]
CHANGE_COLUMNS = [
    "holding_ticker",
    "shares_change",
    "change_pct",
    "price",
    "price_change_pct",
    "vwap",
    "volume",
    "volume_change_pct",
    "shares_t0",
    "shares_t1",
]


def aggregate_security_totals(lots: DataFrame) -> DataFrame:
    """Sum shares and count lots per run date and ticker. ``lots`` may be a streaming DataFrame."""
    return lots.groupBy(*SECURITY_DAY_KEY).agg(
        stable_sum("shares").alias("total_market_shares"),
        F.count("*").alias("lot_count"),
    )


def build_ledger_rows(totals: DataFrame, quotes: DataFrame) -> DataFrame:
    """Join quotes to the output of :func:`aggregate_security_totals` and apply the ledger's column names."""
    return attach_quotes(totals, quotes).select(
        F.col("run_date").alias("record_date"),
        "holding_ticker",
        "total_market_shares",
        "lot_count",
        *QUOTE_COLUMNS,
    )


def priced_total_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions that roll up a security's priced lots, which all have the same quote."""
    return {
        "summed_shares": stable_sum("shares"),
        **{name: F.max(name) for name in QUOTE_COLUMNS},
    }


def roll_up_priced(snapshots: DataFrame) -> DataFrame:
    """Build ledger rows from snapshots that already include quotes, rounding totals to six decimals.

    The input may be lots, or rows pre-aggregated per run date and ticker with :func:`priced_total_aggregates`.
    """
    if "summed_shares" not in snapshots.columns:
        agg_exprs = (
            expr.alias(name) for name, expr in priced_total_aggregates().items()
        )
        snapshots = snapshots.groupBy(*SECURITY_DAY_KEY).agg(*agg_exprs)
    shares = round_half_even("summed_shares", 6).alias("total_market_shares")
    return snapshots.select(
        F.col("run_date").alias("record_date"), "holding_ticker", shares, *QUOTE_COLUMNS
    )


def compute_restated_totals(
    lots: DataFrame, file_log: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Compute each security's total on each of ``days``, using each fund's delivery in effect on that day.

    A delivery's effective date is its file date, or the weekday before its run if that is unknown or in the future. The
    latest effective date on or before the day is used. Ties go to the latest run, which may be after the day.
    """
    file_date = F.col("file_date")
    effective_date = F.col("described")
    deliveries = (
        lots.select(*FUND_DAY_KEY)
        .distinct()
        .join(get_last_file_per_fund(file_log), FUND_DAY_KEY, "left")
    )
    deliveries = deliveries.withColumn(
        "described",
        F.when(file_date <= F.col("run_date"), file_date).otherwise(
            previous_weekday("run_date")
        ),
    )
    next_effective_date = F.lead(effective_date).over(
        Window.partitionBy("etf_ticker").orderBy(effective_date, "run_date")
    )
    covered_days = F.filter(
        F.lit(list(days)).cast("array<date>"),
        lambda day: (day >= effective_date)
        & (F.isnull("superseded") | (day < F.col("superseded"))),
    )
    coverage = deliveries.withColumn("superseded", next_effective_date).select(
        *FUND_DAY_KEY, effective_date, covered_days.alias("days")
    )
    return (
        join_lookup(to_positions(lots), coverage, FUND_DAY_KEY)
        .withColumn("holdings_date", F.explode("days"))
        .groupBy("holdings_date", "holding_ticker")
        .agg(
            F.sum("shares").alias("total_market_shares"),
            F.count("*").alias("fund_count"),
            null_to_zero(
                F.sum(F.when(effective_date < F.col("holdings_date"), F.col("shares")))
            ).alias("carried_shares"),
        )
    )


def compute_market_changes(
    ledger: DataFrame, date_pairs: Sequence[DatePair], currencies: DataFrame
) -> DataFrame:
    """Return securities whose total differs between each pair's ``record_date`` (``t0``) and ``previous_date`` (``t1``).

    Rows are matched on ``stored_ticker``, so two spellings of one ``holding_ticker`` produce two rows.
    """
    sides = explode_comparison_sides_for_pairs(ledger, date_pairs, "record_date")
    return _compute_changes(
        sides, ["record_date", "previous_date"], currencies
    ).withColumns(
        {
            "stored_ticker": F.col("holding_ticker"),
            "holding_ticker": normal_ticker("holding_ticker"),
        }
    )


def compute_market_change_history(
    ledger: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Like :func:`compute_market_changes`, for every pair of consecutive ledger dates, keeping tickers as stored."""
    sides = explode_comparison_sides(
        with_calendar(ledger, ledger, "record_date"), "record_date"
    )
    return _compute_changes(sides, ["record_date", "previous_date"], currencies).select(
        *LEDGER_KEY,
        "previous_date",
        "shares_change",
        "change_pct",
        "price_change_pct",
        "volume_change_pct",
    )


def compute_split_adjusted_changes(
    ledger: DataFrame, splits: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Like :func:`compute_market_change_history`, with pre-split values adjusted by the ``split_factor`` in ``splits``.

    Adjusted changes are rounded, so a split without any trading produces no row.
    """
    sides = explode_comparison_sides(
        with_calendar(ledger, ledger, "record_date"), "record_date"
    )
    scale = F.when(F.col("is_newer"), 1.0).otherwise(F.col("split_factor"))
    adjusted_cols = {
        name: F.col(name) * scale for name in ("total_market_shares", "volume")
    }
    sides = sides.join(splits, LEDGER_KEY, "left").fillna({"split_factor": 1.0})
    group_cols = ["record_date", "previous_date", "split_factor"]
    changes = _compute_changes(
        sides.withColumns({**adjusted_cols, "price": F.col("price") / scale}),
        group_cols,
        currencies,
    )
    decimals = {
        "shares_change": rules.SHARE_DECIMALS,
        "change_pct": 9,
        "price_change_pct": 9,
        "volume_change_pct": 9,
    }
    metric_cols = [
        F.when(F.col("split_factor") == 1, F.col(name))
        .otherwise(round_half_even(name, places))
        .alias(name)
        for name, places in decimals.items()
    ]
    return changes.select(*LEDGER_KEY, *group_cols[1:], *metric_cols).filter(
        F.col("shares_change") != 0
    )


def _compute_changes(
    sides: DataFrame, group_cols: list[str], currencies: DataFrame
) -> DataFrame:
    """Compare each ticker's newer and older values. Missing values count as 0, so entries and exits are included."""

    def side_value(name: str, is_newer: bool) -> Column:
        return null_to_zero(
            F.max(F.when(F.col("is_newer") == is_newer, finite_or_null(name)))
        )

    def pct_change(name: str, zero_base_default: float = 0.0) -> Column:
        return relative_change(
            side_value(name, True), side_value(name, False), zero_base_default
        )

    shares_col = "total_market_shares"
    changes = sides.groupBy(*group_cols, "holding_ticker").agg(
        (side_value(shares_col, True) - side_value(shares_col, False)).alias(
            "shares_change"
        ),
        pct_change(shares_col, zero_base_default=1.0).alias("change_pct"),
        pct_change("price").alias("price_change_pct"),
        pct_change("volume").alias("volume_change_pct"),
        *(side_value(name, True).alias(name) for name in ("price", "vwap", "volume")),
        side_value(shares_col, True).alias("shares_t0"),
        side_value(shares_col, False).alias("shares_t1"),
    )
    return exclude_currencies(changes.filter(F.col("shares_change") != 0), currencies)


def exclude_currencies(df: DataFrame, currencies: DataFrame) -> DataFrame:
    """Drop rows whose ticker is a listed currency code or contains CASH."""
    ticker = normal_ticker("holding_ticker")
    return df.filter(~ticker.contains("CASH")).join(
        currencies, ticker == currencies["code"], "left_anti"
    )


def format_percent_columns(changes: DataFrame) -> DataFrame:
    """Format the share change as a percentage with four decimals, and the price and volume changes with two."""
    decimals = {"change_pct": 4, "price_change_pct": 2, "volume_change_pct": 2}
    return changes.withColumns(
        {name: format_percent(name, places) for name, places in decimals.items()}
    )


def net_buys_sort_order() -> list[Column | str]:
    """Return the sort order that reports use for :func:`compute_market_changes` rows."""
    return [F.desc("shares_change"), "holding_ticker", "stored_ticker"]


def get_top_net_buys(changes: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top :func:`compute_market_changes` rows by share change, ranked and formatted for display."""
    return format_percent_columns(
        top_n_rows(changes, net_buys_sort_order(), limit)
    ).select(
        "rank",
        "holding_ticker",
        "shares_change",
        F.col("change_pct").alias("change_text"),
        "price",
        F.col("price_change_pct").alias("price_change_text"),
        F.col("volume_change_pct").alias("volume_change_text"),
    )


def find_discrepancies(
    ledger: DataFrame, lots: DataFrame, abs_tol: float = 1e-4, rel_tol: float = 1e-9
) -> DataFrame:
    """Reconcile the ledger against lot totals, returning rows that are ``missing``, ``leftover`` or ``different``."""
    expected = F.col("snapshot_shares")
    actual = F.col("ledger_shares")
    totals = (
        lots.groupBy(*SECURITY_DAY_KEY)
        .agg(F.sum("shares"))
        .toDF(*LEDGER_KEY, "snapshot_shares")
    )
    # Spark orders NaN above every number, so a non-finite total counts as different.
    problem = (
        F.when(actual.isNull(), "missing")
        .when(expected.isNull(), "leftover")
        .when(
            F.abs(actual - expected) > F.greatest(F.lit(abs_tol), expected * rel_tol),
            "different",
        )
    )
    return (
        totals.join(
            ledger.select(
                *LEDGER_KEY, F.col("total_market_shares").alias("ledger_shares")
            ),
            LEDGER_KEY,
            "full",
        )
        .select(*LEDGER_KEY, problem.alias("problem"), expected, actual)
        .filter(F.col("problem").isNotNull())
    )
