"""Join market quotes to holdings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwatch import rules
from basketwatch.functions.numbers import finite_or_null
from basketwatch.operators.skew import join_lookup
from basketwatch.schemas import QUOTE_COLUMNS


def filter_to_lookback_window(
    quotes: DataFrame,
    first_run_date: date | None,
    last_run_date: date | None,
    lookback_days: int = rules.QUOTE_LOOKBACK_DAYS,
) -> DataFrame:
    """Filter quotes or payloads to the lookback window of a run date range, so the scan can prune other dates."""
    return quotes.filter(
        F.col("quote_date").between(
            F.date_sub(F.lit(first_run_date), lookback_days), F.lit(last_run_date)
        )
    )


def resolve_quote_dates(
    quotes: DataFrame, lookback_days: int = rules.QUOTE_LOOKBACK_DAYS
) -> DataFrame:
    """Map each ``run_date`` to the latest ``quote_date`` at most ``lookback_days`` before it, if there is one.

    All tickers use the same quote date: a ticker with no quote on that date does not fall back to an earlier one.
    """
    quote_dates = quotes.select(
        F.explode(F.collect_set("quote_date")).alias("quote_date")
    )
    date_pairs = quote_dates.withColumn(
        "run_date",
        F.explode(
            F.array(
                [
                    F.date_add("quote_date", offset)
                    for offset in range(lookback_days + 1)
                ]
            )
        ),
    )
    return date_pairs.groupBy("run_date").agg(F.max("quote_date").alias("quote_date"))


def attach_quotes(
    holdings: DataFrame,
    quotes: DataFrame,
    lookback_days: int = rules.QUOTE_LOOKBACK_DAYS,
) -> DataFrame:
    """Left-join each row to its run's ``quote_date`` and to that date's quote, matching on the exact ticker."""
    join_keys = ["quote_date", "holding_ticker"]
    distinct_quotes = quotes.select(
        "quote_date",
        F.col("ticker").alias("holding_ticker"),
        *(finite_or_null(name).alias(name) for name in QUOTE_COLUMNS),
    ).dropDuplicates(join_keys)
    # Small enough to broadcast: at most one row per calendar day.
    date_lookup = F.broadcast(resolve_quote_dates(quotes, lookback_days))
    return join_lookup(
        holdings.drop("quote_date", *QUOTE_COLUMNS).join(
            date_lookup, "run_date", "left"
        ),
        distinct_quotes,
        join_keys,
        "left",
    )


def revalue(
    holdings: DataFrame,
    quotes: DataFrame,
    lookback_days: int = rules.QUOTE_LOOKBACK_DAYS,
) -> DataFrame:
    """Attach quotes and set ``market_value`` to shares times price, or to null for an unquoted ticker.

    Runs with no quote date keep the issuer's value. That value is preserved in ``reported_value``, so
    the operation is idempotent. Rows may be individual or aggregated lots.
    """
    if "reported_value" not in holdings.columns:
        holdings = holdings.withColumn("reported_value", F.col("market_value"))
    quoted_value = finite_or_null(F.col("shares") * F.col("price"))
    return attach_quotes(holdings, quotes, lookback_days).withColumn(
        "market_value",
        F.when(F.col("quote_date").isNull(), F.col("reported_value")).otherwise(
            quoted_value
        ),
    )


def get_snapshot_prices(priced_snapshots: DataFrame) -> DataFrame:
    """Return the ``price`` per run date and ticker. All lots of a ticker in a snapshot share the same quote."""
    return priced_snapshots.groupBy("run_date", "holding_ticker").agg(
        F.max("price").alias("price")
    )
