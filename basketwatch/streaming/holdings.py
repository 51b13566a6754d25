"""Streaming jobs for raw fund files and holdings records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwatch import rules, schemas
from basketwatch.functions.numbers import stable_sum
from basketwatch.operators import cleaning, ledger, snapshots, trading
from basketwatch.operators.calendar import get_distinct_dates
from basketwatch.operators.costly_rows import repartition_to_all_cores
from basketwatch.operators.pricing import filter_to_lookback_window
from basketwatch.operators.skew import join_lookup
from basketwatch.session import materialize_columnar, run_concurrently, temporary_folder
from basketwatch.sources.tables import (
    FolderPaths,
    read_header_aliases,
    read_table,
    stream_table,
)
from basketwatch.sources.warehouse import Warehouse
from basketwatch.streaming.runner import catch_up


def stream_file_cleaning(
    spark: SparkSession,
    tables: FolderPaths,
    output: str | None = None,
    files_per_batch: int | None = None,
    junk: Sequence[str] = rules.JUNK_TICKER_FRAGMENTS,
    aliases: Mapping[str, str] | None = None,
    header_keywords: Sequence[str] = rules.HEADER_KEYWORDS,
    header_depth: int = rules.HEADER_DEPTH,
) -> DataFrame:
    """Clean issuer files as they arrive and keep each fund's current holdings up to date.

    Row 0 of each current file is stored with its records as a version marker, so a late-arriving older
    file cannot repopulate a fund whose latest file has no holdings.
    """
    warehouse = Warehouse(spark, output)
    header_aliases = read_header_aliases(spark, tables)
    cleaning_rules = rules.CleaningRules(
        junk, aliases or {}, header_keywords, header_depth
    )
    holdings_table = warehouse.keyed_table(
        "live/holdings",
        schemas.CLEANED_HOLDINGS_SCHEMA,
        "etf_ticker",
        ["run_date", "path"],
    )
    rejected_table = warehouse.table(
        "live/unusable_files", schemas.REJECTED_FILES_SCHEMA, by_date="run_date"
    )

    def process_batch(files_df: DataFrame, _: int) -> None:
        with temporary_folder(spark) as temp_dir:
            records_df = cleaning.read_records(
                repartition_to_all_cores(files_df, "path"),
                header_aliases,
                cleaning_rules,
            )
            records_df = materialize_columnar(records_df, temp_dir)
            valid_df = records_df.filter(F.isnull("problem") & F.isnull("reason"))
            rejected_df = cleaning.unusable_files(records_df)
            latest_df = join_lookup(
                valid_df,
                cleaning.newest_files(records_df).select("path"),
                ["path"],
                "left_semi",
            )
            run_concurrently(
                spark,
                lambda: holdings_table.put(latest_df),
                lambda: rejected_table.upsert(rejected_df, ["path"], rejected_df),
            )

    catch_up(
        stream_table(spark, tables, "raw_files", files_per_batch),
        warehouse,
        "file_cleaning",
        process_batch,
    )
    holdings_df = holdings_table.read().filter(F.col("row_no") > 0)
    return holdings_df.select(
        "etf_ticker", "row_no", "path", "run_date", *schemas.HOLDING_COLUMNS
    )


def stream_ledger_rollup(
    spark: SparkSession,
    tables: FolderPaths,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain daily totals per security as holdings arrive, including records that are days late.

    Running totals are held in streaming state. Only totals updated by a micro-batch are priced and upserted.
    """
    warehouse = Warehouse(spark, output)
    ledger_table = warehouse.table(
        "live/ledger", schemas.LIVE_LEDGER_SCHEMA, by_date="record_date"
    )

    def process_batch(updates_df: DataFrame, _: int) -> None:
        with temporary_folder(spark) as temp_dir:
            updates_df = materialize_columnar(updates_df, temp_dir)
            if dates := get_distinct_dates(updates_df):
                quotes_df = filter_to_lookback_window(
                    read_table(spark, tables, "daily_quotes"), dates[0], dates[-1]
                )
                keys_df = updates_df.withColumnRenamed("run_date", "record_date")
                ledger_table.upsert(
                    ledger.build_ledger_rows(updates_df, quotes_df),
                    ledger.LEDGER_KEY,
                    replaced=keys_df,
                )

    lots_df = snapshots.to_lots(
        stream_table(spark, tables, "fund_holdings", files_per_batch)
    )
    catch_up(
        ledger.aggregate_security_totals(lots_df),
        warehouse,
        "ledger_rollup",
        process_batch,
    )
    return ledger_table.read()


def stream_position_changes(
    spark: SparkSession,
    tables: FolderPaths,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Publish each fund's trades when its next file arrives, and recompute them when a file arrives late.

    A state table holds the positions for each fund's two latest dates as partial sums per batch ID.
    A replayed batch overwrites its own sums, which makes the write idempotent. Older dates are evicted,
    so the table does not grow over time.
    """
    warehouse = Warehouse(spark, output)
    state_table = warehouse.keyed_table(
        "live/recent_positions", schemas.RECENT_POSITIONS_SCHEMA, "etf_ticker"
    )
    trades_table = warehouse.keyed_table(
        "live/trades", schemas.TRADES_SCHEMA, "etf_ticker"
    )

    def process_batch(lots_df: DataFrame, batch_id: int) -> None:
        partial_sums_df = lots_df.groupBy("run_date", *trading.POSITION_KEY).agg(
            stable_sum("shares").alias("shares")
        )
        with temporary_folder(spark) as temp_dir:
            incoming_df = materialize_columnar(
                partial_sums_df.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
                temp_dir,
            )
            funds_df = materialize_columnar(
                incoming_df.select("etf_ticker").distinct(), temp_dir
            )
            merged_df = (
                state_table.read(funds_df)
                .filter(F.col("batch_id") != batch_id)
                .unionByName(incoming_df)
            )
            latest_df = materialize_columnar(
                trading.filter_latest_two_dates_per_fund(merged_df).select(
                    *incoming_df.columns
                ),
                temp_dir,
            )
            run_concurrently(
                spark,
                lambda: state_table.put(latest_df),
                lambda: trades_table.put(
                    trading.get_latest_trades(latest_df), funds_df
                ),
            )

    lots_df = snapshots.to_lots(
        stream_table(spark, tables, "fund_holdings", files_per_batch)
    )
    catch_up(
        lots_df.select("run_date", *trading.POSITION_KEY, "shares"),
        warehouse,
        "position_changes",
        process_batch,
    )
    return trades_table.read()
