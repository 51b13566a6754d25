"""Readers for raw file inputs (the downloads and the manifest) on any storage available to the session."""

from __future__ import annotations

from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwatch.functions.dates import utc_date
from basketwatch.functions.text import decode_text
from basketwatch.sources.filesystem import Folder
from basketwatch.sources.lines import is_compressed, read_lines
from basketwatch.sources.scans import decode_file_uri, scan_files

_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"

# Spark packs files into tasks by size plus a per-file open cost. The 4 MB default suits Parquet, but would limit
# each task to 32 downloads of a few KB, so task startup overhead would exceed the read time.
_OPEN_COST_BYTES = 4096

# The largest files are scheduled first, so running several tasks per core keeps them from becoming stragglers.
_TASKS_PER_CORE = 4


def read_download_folder(
    spark: SparkSession, folder: str, run_date: date | None = None
) -> DataFrame:
    """Recursively read every file under ``folder``, regardless of name, using the ``raw_files`` table schema.

    An extra ``size_bytes`` column comes from file metadata, so jobs that do not use ``content`` never open a file.
    If ``run_date`` is omitted, it is inferred from a parent ``run_date=YYYY-MM-DD`` folder, falling back to the
    innermost ``YYYY-MM-DD`` folder and then to the file's modification date. Filters on the run date or path are
    pushed down to the file listing.
    """
    scan = scan_files(_build_small_files_session(spark), [folder], "binaryFile")
    non_empty_df = scan.rows.select(
        decode_file_uri("_metadata.file_path").alias("path"),
        "content",
        F.col("_metadata.file_modification_time").alias("saved_at"),
        F.col("_metadata.file_size").alias("size_bytes"),
    )
    # A union inherits the session of its left DataFrame, which here is the caller's session.
    files_df = _list_empty_files(
        Folder(spark, folder), scan.files.join(non_empty_df, "path", "anti")
    ).unionByName(non_empty_df)
    path_dates = (
        F.regexp_extract("path", f"^.*/{prefix}({_DATE_PATTERN})/", 1).try_cast("date")
        for prefix in ("run_date=", "")
    )
    run_date_col = F.coalesce(F.lit(run_date), *path_dates, utc_date("saved_at"))
    return files_df.select(
        "path", run_date_col.alias("run_date"), "content", "saved_at", "size_bytes"
    )


def read_manifest_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a manually maintained text manifest using the ``manifest_lines`` table schema. Job IDs are line numbers."""
    if not Folder(spark, path).is_file():
        raise FileNotFoundError(f"There is no file {path}.")
    lines_df, files_df = read_lines(spark, [path])
    if not files_df.filter(is_compressed("path")).isEmpty():
        raise ValueError(f"The manifest {path} must be plain text.")
    return lines_df.select(
        F.col("line_no").alias("job_id"),
        decode_text(F.col("line").cast("binary")).alias("line"),
    )


def _build_small_files_session(spark: SparkSession) -> SparkSession:
    """Create a session with the config of ``spark``, tuned to pack many small files per task. ``spark`` is unchanged."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.files.openCostInBytes", _OPEN_COST_BYTES)
    session.conf.set(
        "spark.sql.files.minPartitionNum",
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    return session


def _list_empty_files(root: Folder, empty_files_df: DataFrame) -> DataFrame:
    """Build rows for zero-byte files, which Spark lists but returns no rows for. Timestamps come from the file system."""
    paths = empty_files_df.toArrow()["path"]
    mtimes = pa.array(root.modified_millis(paths.to_pylist()), pa.int64())
    return root.spark.createDataFrame(
        pa.table({"path": paths, "millis": mtimes})
    ).select(
        "path",
        F.lit(b"").alias("content"),
        F.timestamp_millis("millis").alias("saved_at"),
        F.lit(0).cast("bigint").alias("size_bytes"),
    )
