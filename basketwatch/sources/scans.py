"""Recursive scans with Spark's built-in file sources, including hidden files.

Spark lists the folders, in parallel if there are many, and reads them through the session's Hadoop file systems, so
the session's mounts and credentials apply. However, it skips names that start with a dot or an underscore, and fund
files can have such names. Hidden entries are searched for only if the file system reports more files than Spark
listed. Each hidden folder is then added as an extra root, and each hidden file is mounted through ViewFs under a
non-hidden name, so the same readers can load them.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwatch.sources.filesystem import Folder, escape_glob

_HIDDEN_NAME_PATTERN = re.compile(r"/(?:\.[^/]*|_[^/=]*)\Z")

# Success markers, checksums and temporary files that Hadoop writers leave alongside the data.
_METADATA_FILE_PATTERN = re.compile(r"/(?:_SUCCESS|\.[^/]*\.crc)\Z|/_temporary(?:/|\Z)")

# Name prefix of the ViewFs mount tables for hidden files. Each file is mounted as its hex-encoded real path
# followed by its original extension, which Hadoop uses to choose the compression codec.
_MOUNT_TABLE_PREFIX = "hidden-files-"
_EXTENSION_PATTERN = re.compile(r"(?:\.[A-Za-z0-9]+)?\Z")


class FileScan(NamedTuple):
    """The result of :func:`scan_files`. Zero-byte files appear in ``files`` but produce no rows."""

    rows: DataFrame  # rows from the data source, with Spark's ``_metadata`` column
    files: DataFrame  # the ``path`` of every file


def scan_files(
    spark: SparkSession, roots: Sequence[str], file_format: str, **options: str
) -> FileScan:
    """Read the files and folders in ``roots`` recursively with the given Spark file format.

    Roots are literal paths, never glob patterns. A missing root raises ``FileNotFoundError``.
    """
    folders = [Folder(spark, root) for root in roots]
    if missing_paths := [folder.path for folder in folders if not folder.exists()]:
        raise FileNotFoundError(f"There is no {missing_paths[0]}.")
    df = _load(spark, folders, file_format, options)
    # Spark lists a few hidden files, such as Parquet's ``_metadata``, even though it does not read them.
    listed_count = (
        _list_input_files(df)
        .filter(~F.col("value").rlike(_HIDDEN_NAME_PATTERN.pattern))
        .count()
    )
    unlisted_count = sum(folder.file_count() for folder in folders) - listed_count
    if unlisted_count and (
        hidden_entries := list(_find_hidden_entries(folders, unlisted_count))
    ):
        df = _load(spark, folders + hidden_entries, file_format, options)
    return FileScan(
        df, _list_input_files(df).select(decode_file_uri("value").alias("path"))
    )


def decode_file_uri(uri: Column | str) -> Column:
    """Convert a scanned file's percent-encoded ``uri`` to its original path, resolving hidden-file mounts."""
    decoded_path = F.url_decode(
        F.replace(
            F.regexp_replace(uri, "^([^:/]+):///", "$1:/"), F.lit("+"), F.lit("%2B")
        )
    )
    mount_target = F.unhex(
        F.substring_index(F.substring_index(uri, "/", -1), ".", 1)
    ).cast("string")
    return F.when(
        F.startswith(uri, F.lit(f"viewfs://{_MOUNT_TABLE_PREFIX}")), mount_target
    ).otherwise(decoded_path)


def _load(
    spark: SparkSession,
    entries: Sequence[Folder],
    file_format: str,
    options: Mapping[str, str],
) -> DataFrame:
    mount_table = _MOUNT_TABLE_PREFIX + uuid.uuid4().hex
    paths = []
    mount_options = {}
    for entry in entries:
        path, uri = entry.qualified()
        if _HIDDEN_NAME_PATTERN.search(path) and entry.is_file():
            link_name = path.encode().hex() + _EXTENSION_PATTERN.search(path)[0]
            mount_options[f"fs.viewfs.mounttable.{mount_table}.link./{link_name}"] = uri
            path = f"viewfs://{mount_table}/{link_name}"
        paths.append(escape_glob(path))
    return spark.read.load(
        paths, file_format, recursiveFileLookup=True, **options, **mount_options
    )


def _find_hidden_entries(
    roots: Sequence[Folder], unlisted_count: int
) -> Iterator[Folder]:
    """Yield hidden data files and folders, stopping early once metadata files account for all unlisted files."""
    for root in roots:
        root_path = root.qualified()[0]
        for entry in root.find("[._]*"):
            if not _METADATA_FILE_PATTERN.search(entry.path.removeprefix(root_path)):
                yield entry
            elif entry.is_file():
                unlisted_count -= 1
                if not unlisted_count:
                    return


def _list_input_files(df: DataFrame) -> DataFrame:
    """Return ``df.inputFiles()`` as a DataFrame with a ``value`` column, avoiding a JVM round trip per file."""
    spark = df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    java_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(java_dataset.toDF(), spark)
