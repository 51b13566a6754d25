"""Readers for the input tables: ``<name>.parquet`` files or folders, loaded with their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwatch import rules
from basketwatch.schemas import INPUT_TABLE_SCHEMAS
from basketwatch.sources.filesystem import Folder
from basketwatch.sources.store import PartitionedTable

# Search path for input tables: one folder, or several searched in order until the table is found. A
# warehouse folder is also valid here, so one job's output can be the next job's input.
FolderPaths = str | Sequence[str]

# Alias tables with up to this many rows are inlined as literals in the cleaning plan to avoid a shuffle.
MAX_INLINED_ALIASES = 1000


def has_table(spark: SparkSession, search_paths: FolderPaths, name: str) -> bool:
    """Check whether an input table exists in any of the search paths."""
    return _find_table_folder(spark, search_paths, name) is not None


def read_table(spark: SparkSession, search_paths: FolderPaths, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(
        _locate(spark, search_paths, name)
    )


def stream_table(
    spark: SparkSession,
    search_paths: FolderPaths,
    name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a stream that picks up Parquet files as they arrive."""
    reader = spark.readStream.schema(INPUT_TABLE_SCHEMAS[name])
    path = _locate(spark, search_paths, name)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Folder(spark, path).is_file():
        # The streaming file source requires a folder or a glob, so express a single-file table as a glob.
        parent_path, _, file_name = path.rpartition("/")
        path = f"{parent_path}/{{{file_name}}}"
    return reader.parquet(path)


def newest_dates(
    spark: SparkSession, search_paths: FolderPaths, name: str, date_col: str, limit: int
) -> list[date]:
    """Return an input table's latest ``limit`` dates, newest first. If it is partitioned by date, older ones are not read."""
    folder = Folder(spark, _locate(spark, search_paths, name))
    if any(entry.startswith(f"{date_col}=") for entry in folder.names()):
        return PartitionedTable(
            folder, INPUT_TABLE_SCHEMAS[name], by_date=date_col
        ).newest_dates(limit)
    dates_desc = F.sort_array(F.collect_set(date_col), asc=False)
    return read_table(spark, search_paths, name).select(dates_desc).first()[0][:limit]


def read_header_aliases(
    spark: SparkSession, search_paths: FolderPaths
) -> dict[str, str] | DataFrame:
    """Return the mapping from column header to standard field, using the built-in aliases if there is no table.

    A table that is too large to inline is returned as a DataFrame for the caller to join.
    """
    if not has_table(spark, search_paths, "header_aliases"):
        return {
            header: field
            for field, headers in rules.HEADER_ALIASES.items()
            for header in headers
        }
    aliases_df = read_table(spark, search_paths, "header_aliases")
    alias_rows = aliases_df.take(MAX_INLINED_ALIASES + 1)
    return dict(alias_rows) if len(alias_rows) <= MAX_INLINED_ALIASES else aliases_df


def read_currency_codes(spark: SparkSession, search_paths: FolderPaths) -> DataFrame:
    """Return the ``code`` of every ticker that represents a currency, using the built-in list if there is no table."""
    if has_table(spark, search_paths, "currency_codes"):
        return read_table(spark, search_paths, "currency_codes")
    return spark.tvf.explode(F.lit(list(rules.CURRENCY_CODES))).toDF("code")


def _locate(spark: SparkSession, search_paths: FolderPaths, name: str) -> str:
    if folder := _find_table_folder(spark, search_paths, name):
        return f"{folder.path}/{name}.parquet"
    raise FileNotFoundError(f"There is no {name}.parquet in {search_paths}.")


def _find_table_folder(
    spark: SparkSession, search_paths: FolderPaths, name: str
) -> Folder | None:
    paths = search_paths if isinstance(search_paths, list | tuple) else [search_paths]
    return next(
        (
            folder
            for path in paths
            if (folder := Folder(spark, path)).has(f"{name}.parquet")
        ),
        None,
    )
