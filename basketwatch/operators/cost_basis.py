"""Moving average cost basis per security across all funds, derived from share changes in the ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketwatch import rules
from basketwatch.functions.numbers import (
    is_positive,
    null_to_zero,
    positive_or_null,
    round_half_even,
)
from basketwatch.operators.ledger import LEDGER_KEY


def compute_cost_basis(ledger: DataFrame, splits: DataFrame) -> DataFrame:
    """Compute ``average_cost``, cumulative sale proceeds and cost of shares sold per ledger row with shares and a price.

    Trades are priced at the day's VWAP, falling back to the close. Purchases update the average cost, sales leave it
    unchanged, and a ``split_factor`` from ``splits`` rescales it. A gap in a ticker's dates is not treated as a sale.
    """
    ticker_window = Window.partitionBy("holding_ticker").orderBy("record_date")
    previous_shares = F.lag("total_market_shares").over(ticker_window) * F.col(
        "split_factor"
    )
    trades = (
        ledger.filter(is_positive("total_market_shares") & is_positive("price"))
        .join(splits, list(LEDGER_KEY), "left")
        .fillna({"split_factor": 1})
        .withColumns(
            {
                "held_before": previous_shares,
                "trade_price": F.coalesce(positive_or_null("vwap"), "price"),
            }
        )
        .withColumn(
            "change",
            round_half_even(
                F.col("total_market_shares") - F.col("held_before"),
                rules.SHARE_DECIMALS,
            ),
        )
    )

    def cumulative_sales(price_col: str) -> Column:
        return null_to_zero(
            F.sum(
                F.when(F.col("change") < 0, -F.col("change") * F.col(price_col))
            ).over(ticker_window)
        )

    return _with_average_cost(trades).select(
        *LEDGER_KEY,
        "total_market_shares",
        "trade_price",
        "average_cost",
        F.try_divide("price", "average_cost").alias("price_to_cost"),
        cumulative_sales("trade_price").alias("sale_proceeds"),
        cumulative_sales("average_cost").alias("sold_cost"),
    )


def _with_average_cost(trades: DataFrame) -> DataFrame:
    """Add ``average_cost`` by folding over an array of each ticker's trades.

    A fold is needed because each cost depends on the previous one. The array holds at most one trade per day.
    """

    def append_next_cost(acc: Column, trade: Column) -> Column:
        prev_cost = F.try_element_at(acc, F.lit(-1)) / trade.split_factor
        weighted_cost = (
            prev_cost * trade.held_before + trade.trade_price * trade.change
        ) / (trade.held_before + trade.change)
        return F.array_append(
            acc,
            F.coalesce(
                F.when(trade.change > 0, weighted_cost), prev_cost, trade.trade_price
            ),
        )

    trade_cols = (
        "record_date",
        "total_market_shares",
        "price",
        "trade_price",
        "split_factor",
        "held_before",
        "change",
    )
    histories = trades.groupBy("holding_ticker").agg(
        F.sort_array(F.collect_list(F.struct(*trade_cols))).alias("trade")
    )
    costs = F.aggregate("trade", F.array().cast("array<double>"), append_next_cost)
    costs_df = histories.withColumn("average_cost", costs)
    exploded_df = costs_df.select(
        "holding_ticker", F.inline_outer(F.arrays_zip("trade", "average_cost"))
    )
    return exploded_df.select("holding_ticker", "trade.*", "average_cost")
