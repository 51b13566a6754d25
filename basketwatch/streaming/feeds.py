"""Streaming jobs for quote service payloads and the downloader's request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketwatch import schemas
from basketwatch.functions.dates import utc_date
from basketwatch.operators import quotes, responses
from basketwatch.session import materialize_columnar, run_concurrently, temporary_folder
from basketwatch.sources.tables import FolderPaths, stream_table
from basketwatch.sources.warehouse import Warehouse
from basketwatch.streaming.runner import catch_up


def stream_latest_quotes(
    spark: SparkSession,
    tables: FolderPaths,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the latest quote per security as new, duplicate and corrected payloads arrive.

    Stored quotes record their source payload and are ranked by the same ordering as incoming bars, so a
    late correction for an earlier date never overwrites a more recent quote.
    """
    warehouse = Warehouse(spark, output)
    quotes_table = warehouse.keyed_table(
        "live/quotes", schemas.LIVE_QUOTES_SCHEMA, "ticker", quotes.RECENCY
    )
    rejected_table = warehouse.table(
        "live/rejected_payloads", schemas.REJECTED_PAYLOADS_SCHEMA, by_date="quote_date"
    )

    def process_batch(parsed_df: DataFrame, _: int) -> None:
        with temporary_folder(spark) as temp_dir:
            parsed_df = materialize_columnar(parsed_df, temp_dir)
            latest_df = quotes.newest_bars(quotes.bars(parsed_df), ["ticker"])
            rejected_df = quotes.rejected_payloads(parsed_df)
            run_concurrently(
                spark,
                lambda: quotes_table.put(latest_df),
                lambda: rejected_table.upsert(rejected_df, ["payload_id"], rejected_df),
            )

    payloads_df = stream_table(spark, tables, "quote_payloads", files_per_batch)
    catch_up(
        quotes.parse_payloads(payloads_df), warehouse, "latest_quotes", process_batch
    )
    return quotes_table.read().select(
        "ticker", "quote_date", "payload_id", *schemas.QUOTE_COLUMNS
    )


def stream_fetch_health(
    spark: SparkSession,
    tables: FolderPaths,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count requests per issuer host in ten-minute tumbling windows to detect outages and throttling.

    Streaming state holds only the request deduplication keys and the counts, never response bodies.
    """
    warehouse = Warehouse(spark, output)
    health_table = warehouse.table(
        "live/fetch_health", schemas.FETCH_HEALTH_SCHEMA, by_date="period_date"
    )

    def process_batch(updates_df: DataFrame, _: int) -> None:
        with temporary_folder(spark) as temp_dir:
            updates_df = materialize_columnar(
                updates_df.withColumn("period_date", utc_date("period_start")), temp_dir
            )
            health_table.upsert(updates_df, ["host", "period_start"], updates_df)

    responses_df = stream_table(spark, tables, "fetch_responses", files_per_batch)
    catch_up(
        responses.compute_fetch_health(responses_df),
        warehouse,
        "fetch_health",
        process_batch,
    )
    return health_table.read().drop("period_date")
