"""Input table readers shared across jobs."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwatch.operators.costly_rows import repartition_to_all_cores
from basketwatch.operators.pricing import filter_to_lookback_window
from basketwatch.operators.snapshots import to_lots
from basketwatch.sources.folders import read_download_folder, read_manifest_file
from basketwatch.sources.tables import FolderPaths, newest_dates, read_table


def read_all_lots(spark: SparkSession, tables: FolderPaths) -> DataFrame:
    """Read the lots for all run dates."""
    return to_lots(read_table(spark, tables, "fund_holdings"))


def raw_files(
    spark: SparkSession, tables: FolderPaths, downloads: str | None = None
) -> DataFrame:
    """Read downloaded files from the ``downloads`` folder if given, otherwise from the ``raw_files`` table."""
    if downloads:
        return read_download_folder(spark, downloads)
    return repartition_to_all_cores(read_table(spark, tables, "raw_files"), "path")


def read_latest_raw_files(spark: SparkSession, tables: FolderPaths) -> DataFrame:
    """Read the files for the latest run date in the ``raw_files`` table."""
    latest_dates = newest_dates(spark, tables, "raw_files", "run_date", 1)
    return read_table(spark, tables, "raw_files").filter(
        F.col("run_date").isin(latest_dates)
    )


def manifest_lines(
    spark: SparkSession, tables: FolderPaths, manifest: str | None = None
) -> DataFrame:
    """Read the download manifest from the ``manifest`` text file if given, otherwise from the ``manifest_lines`` table."""
    return (
        read_manifest_file(spark, manifest)
        if manifest
        else read_table(spark, tables, "manifest_lines")
    )


class LatestRunInputs:
    """Input tables filtered to the data needed for the latest holdings run date, with filters pushed down to the scan."""

    def __init__(self, spark: SparkSession, tables: FolderPaths):
        self._spark, self._tables = spark, tables
        # The latest run date as a single-element list, or an empty list if there are no holdings.
        self.dates = newest_dates(spark, tables, "fund_holdings", "run_date", 1)
        self.date: date | None = max(self.dates, default=None)
        self.holdings = self._read("fund_holdings").filter(
            F.col("run_date") == self.date
        )

    @cached_property
    def lots(self) -> DataFrame:
        return to_lots(self.holdings)

    @cached_property
    def file_log(self) -> DataFrame:
        return self._read("file_log").filter(F.col("run_date") == self.date)

    @cached_property
    def quotes(self) -> DataFrame:
        return filter_to_lookback_window(
            self._read("daily_quotes"), self.date, self.date
        )

    def _read(self, table_name: str) -> DataFrame:
        return read_table(self._spark, self._tables, table_name)
