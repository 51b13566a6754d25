"""The output directory for job tables, CSV reports and run summaries."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketwatch import schemas
from basketwatch.session import new_scratch_path
from basketwatch.sources.filesystem import Folder
from basketwatch.sources.keyed import KeyedTable
from basketwatch.sources.reports import (
    DatedReport,
    SortOrder,
    ReportFormatter,
    write_dated_report,
    write_report,
)
from basketwatch.sources.store import LatestPartitionView, PartitionedTable

log = logging.getLogger(__name__)


def format_dated_name(name: str, day: date) -> str:
    """Return the summary name for a run date, as ``<name>_YYYYMMDD``."""
    return f"{name}_{day:%Y%m%d}"


class Warehouse:
    """Catalog of job outputs under one root, which defaults to a new shared scratch directory.

    Tables that other jobs can read as input have the same names as the corresponding input tables.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Folder(spark, root or new_scratch_path(spark, "warehouse"))

    def table(
        self,
        name: str,
        schema: StructType | str,
        by_date: str | None = None,
        by_key: str | None = None,
    ) -> PartitionedTable:
        return PartitionedTable(self.root.child(name), schema, by_date, by_key)

    def keyed_table(
        self, name: str, schema: str, key: str, version_cols: Sequence[str] = ()
    ) -> KeyedTable:
        return KeyedTable(self.root.child(name), schema, key, version_cols)

    @property
    def saved_files(self) -> KeyedTable:
        """The download cache: the latest file per file name, persisted across run dates."""
        return self.keyed_table("saved_files", schemas.SAVED_FILES_SCHEMA, "file_name")

    @property
    def downloads(self) -> PartitionedTable:
        """The file selected for each download job."""
        return self.table(
            "raw_files.parquet", schemas.DOWNLOADS_SCHEMA, by_date="run_date"
        )

    @property
    def cleaned(self) -> PartitionedTable:
        """Cleaned holdings for every run date and fund."""
        return self.table(
            "cleaned_holdings",
            schemas.CLEANED_HOLDINGS_SCHEMA,
            by_date="run_date",
            by_key="etf_ticker",
        )

    @property
    def deliveries(self) -> PartitionedTable:
        """The source file for each fund and run date, including files that produced no cleaned rows."""
        return self.table(
            "file_log.parquet", schemas.FILE_LOG_SCHEMA, by_date="run_date"
        )

    @property
    def file_grades(self) -> PartitionedTable:
        """File statuses from the daily run's freshness reports."""
        return self.table("file_grades", schemas.FILE_STATUS_SCHEMA, by_date="run_date")

    @property
    def unusable_files(self) -> PartitionedTable:
        """Files rejected during cleaning, with the rejection reason."""
        return self.table(
            "unusable_files", schemas.REJECTED_FILES_SCHEMA, by_date="run_date"
        )

    @property
    def holdings(self) -> PartitionedTable:
        """Each fund's cleaned holdings as of each run date, whether delivered that day or carried forward."""
        return self.table(
            "fund_holdings.parquet", schemas.CLEANED_HOLDINGS_SCHEMA, by_date="run_date"
        )

    @property
    def current_holdings(self) -> KeyedTable:
        """Each fund's holdings from its latest delivery."""
        return self.keyed_table(
            "current_holdings",
            schemas.CLEANED_HOLDINGS_SCHEMA,
            "etf_ticker",
            ["run_date"],
        )

    @property
    def snapshots(self) -> PartitionedTable:
        """Scored and optionally priced lots for all funds on every run date."""
        return self.table("snapshots", schemas.SNAPSHOTS_SCHEMA, by_date="run_date")

    @property
    def latest_snapshot(self) -> LatestPartitionView:
        """A view of the latest snapshot partition. Writing a snapshot publishes it here automatically."""
        return LatestPartitionView(self.snapshots)

    @property
    def position_versions(self) -> PartitionedTable:
        """Versioned position history (SCD Type 2), partitioned by ``valid_to``."""
        return self.table(
            "position_history", schemas.POSITION_VERSIONS_SCHEMA, by_date="valid_to"
        )

    @property
    def quotes(self) -> PartitionedTable:
        """End-of-day quotes, partitioned by trading day."""
        return self.table(
            "daily_quotes.parquet", schemas.QUOTES_SCHEMA, by_date="quote_date"
        )

    @property
    def ledger(self) -> PartitionedTable:
        """Total shares held across all funds, per security and date."""
        return self.table(
            "share_ledger.parquet", schemas.LEDGER_SCHEMA, by_date="record_date"
        )

    def save(self, name: str, df: DataFrame, by_date: str | None = None) -> DataFrame:
        """Overwrite a table with ``df`` and read it back. With ``by_date``, replace only the dates in ``df``."""
        table = self.table(name, df.schema, by_date)
        if by_date:
            table.replace_dates(df)
        else:
            table.overwrite(df)
        return table.read()

    def report(
        self,
        name: str,
        df: DataFrame,
        sort_order: SortOrder,
        by_date: str | None = None,
    ) -> DataFrame:
        """Write ``df`` to ``reports/<name>`` as UTF-8 CSV with a header and return the materialized rows.

        With ``by_date``, write a separate report for each date in ``df``.
        """
        return write_report(
            f"{self.root.path}/reports/{name}",
            df,
            sort_order,
            [by_date] if by_date else [],
        )

    def dated_report(
        self,
        name: str,
        df: DataFrame,
        sort_order: SortOrder,
        formatter: ReportFormatter | None = None,
        **dates: Sequence[date],
    ) -> DatedReport:
        """Write ``reports/<name>`` for any number of dates in one query plan, including dates with no rows.

        ``run_date=[...]`` specifies the date column and its values. ``formatter`` applies only to the written files.
        """
        return write_dated_report(
            f"{self.root.path}/reports/{name}", df, sort_order, dates, formatter
        )

    def summarize(self, job: str, **metrics: object) -> None:
        """Log a job's summary metrics and write them to ``summaries/<job>.json``."""
        log.info(
            "%s: %s",
            job,
            ", ".join(f"{name}={value}" for name, value in metrics.items()),
        )
        self.root.child("summaries").write_json(f"{job}.json", metrics)

    def summary(self, job: str) -> dict | None:
        """Return the metrics from the job's last run, or None if it has never run."""
        return self.root.child("summaries").read_json(f"{job}.json")
