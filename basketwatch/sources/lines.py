"""Read text files of any size with line numbers, in a single pass of Spark's splittable text source."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketwatch.functions.text import base_name
from basketwatch.session import materialize_columnar
from basketwatch.sources.scans import FileScan, decode_file_uri, scan_files

# Extensions that Hadoop decompresses automatically, failing the whole job if decompression fails.
_COMPRESSED_EXTENSIONS = (
    "bz2",
    "deflate",
    "gz",
    "gzip",
    "lz4",
    "snappy",
    "zst",
    "zstd",
)

# This encoding maps every byte to a character, so non-UTF-8 text round-trips unchanged.
_BYTE_PRESERVING_ENCODING = "ISO-8859-1"


def is_compressed(path: Column | str) -> Column:
    """Check whether a path has a compressed file extension."""
    return F.substring_index(path, ".", -1).isin(
        *_COMPRESSED_EXTENSIONS, *map(str.upper, _COMPRESSED_EXTENSIONS)
    )


class FileFilter(NamedTuple):
    """Selects files by name, so excluded files are never opened.

    A file is included if its base name matches the glob ``names``, which supports ``*`` and ``?``. Compressed files
    are read only if ``unpack`` is set. Spark cannot skip a corrupt one without silently losing rows, so the read
    fails and reports the file. Bzip2 files are splittable; any other compressed file is read by a single task.
    """

    names: str = "*"
    unpack: bool = False

    def counts(self, path: Column | str) -> Column:
        if self.names == "*":
            return F.lit(True)
        pattern = "".join(
            {"*": ".*", "?": "."}.get(character, re.escape(character))
            for character in self.names
        )
        return base_name(path).rlike(rf"(?s)\A{pattern}\z")

    def opens(self, uri: Column) -> Column:
        return self.counts(decode_file_uri(uri)) & (
            F.lit(self.unpack) | ~is_compressed(uri)
        )


def read_lines(
    spark: SparkSession,
    roots: Sequence[str],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    file_filter: FileFilter = FileFilter(),
) -> FileScan:
    """Read each ``line`` with its ``path``, 1-based ``line_no``, line ``ending`` and input ``split`` offset.

    Lines end at LF, CRLF or CR. Bytes are preserved even if they are not valid UTF-8, but a file's byte order mark is
    stripped. ``file`` is a numeric surrogate key for the path, for use in joins, and ``top_no`` is the number of the
    file's first non-empty line. ``transform`` may add columns derived from ``line``.

    Files are read once and their lines are materialized without a shuffle. A line's number is its position within
    its split plus the line count of the file's preceding splits, so only one row per split is ever sorted.
    """
    scan = scan_files(spark, roots, "text", lineSep="\n")
    uri = F.col("_metadata.file_path")
    split_offset = F.col("_metadata.file_block_start")
    raw_df = scan.rows.filter(file_filter.opens(uri)).select(
        uri, split_offset.alias("split"), "value"
    )
    helper_cols = {
        "place": F.monotonically_increasing_id(),
        "is_filled": F.col("line") != "",
    }
    lines_df = materialize_columnar(
        transform(_split_on_carriage_returns(raw_df)).withColumns(helper_cols)
    )
    numbered_df = lines_df.join(
        materialize_columnar(_compute_split_offsets(lines_df)), ["file_path", "split"]
    )
    numbered_df = numbered_df.withColumn("line_no", F.col("place") + F.col("shift"))
    return FileScan(
        numbered_df.drop("file_path", "shift", *helper_cols),
        scan.files.filter(file_filter.counts("path")),
    )


def _split_on_carriage_returns(df: DataFrame) -> DataFrame:
    """Split LF-delimited rows on CR and record each line's ending.

    The scan splits only on LF because Spark does not report which line ending it matched, and quoted cells must
    preserve their original line endings.
    """
    raw_bytes = F.col("value").cast("binary")
    ends_with_cr = F.col("value").endswith("\r")
    body = F.when(
        ends_with_cr, F.substring(raw_bytes, 1, F.length(raw_bytes) - 1).cast("string")
    ).otherwise(F.col("value"))
    df = df.withColumns(
        {"body": body, "ending": F.when(ends_with_cr, "\r\n").otherwise("\n")}
    )
    df = df.withColumn(
        "returns",
        F.octet_length("body") - F.octet_length(F.replace("body", F.lit("\r"))),
    )
    has_no_cr = F.col("returns") == 0
    segments = F.split(
        F.decode(F.col("body").cast("binary"), _BYTE_PRESERVING_ENCODING), "\r"
    )
    exploded = F.posexplode_outer(
        F.when(has_no_cr, F.array("body")).otherwise(segments)
    )
    return df.select(
        "file_path", "split", "ending", "returns", exploded.alias("at", "piece")
    ).select(
        "file_path",
        "split",
        F.when(has_no_cr, F.col("piece"))
        .otherwise(F.encode("piece", _BYTE_PRESERVING_ENCODING).cast("string"))
        .alias("line"),
        F.when(F.col("at") < F.col("returns"), "\r")
        .otherwise(F.col("ending"))
        .alias("ending"),
    )


def _compute_split_offsets(lines_df: DataFrame) -> DataFrame:
    """Return each split's offset (``shift``) from row IDs to line numbers, with its ``path``, ``file`` and ``top_no``."""
    file_window = Window.partitionBy("file_path")
    splits_df = lines_df.groupBy("file_path", "split").agg(
        F.count("*").alias("lines"),
        F.max("place").alias("last"),
        F.min(F.when(F.col("is_filled"), F.col("place"))).alias("top"),
    )
    offsets_df = splits_df.withColumn(
        "shift", F.sum("lines").over(file_window.orderBy("split")) - F.col("last")
    )
    return offsets_df.select(
        "file_path",
        "split",
        "shift",
        decode_file_uri("file_path").alias("path"),
        F.min("last").over(file_window).alias("file"),
        F.min(F.col("top") + F.col("shift")).over(file_window).alias("top_no"),
    )
