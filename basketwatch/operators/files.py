"""File-level operations on downloads: inventory, fund attribution, duplicate detection and content validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwatch import rules
from basketwatch.functions import urls
from basketwatch.functions.text import (
    SPACE,
    base_name,
    contains_any,
    decode_text,
    first_match,
    map_lookup,
    split_lines,
    strip,
)
from basketwatch.operators.skew import join_lookup

_SAMPLE_LINES = 5
_MIN_TEXT_LINES = 3


def build_inventory(raw_files: DataFrame) -> DataFrame:
    """Return the files eligible for cleaning, with ``ext``, ``size_bytes`` and ``etf_ticker`` added.

    The ticker is the first run of two to six uppercase letters in the file name, falling back to the name up to its
    first dot. If the source already provides ``size_bytes``, the file content is not read.
    """
    file_name = base_name("path")
    size = (
        F.col("size_bytes")
        if "size_bytes" in raw_files.columns
        else F.length("content")
    )
    return raw_files.withColumns(
        {
            "ext": F.lower(F.regexp_extract("path", r"\.([^./]*)\z", 1)),
            "size_bytes": size.cast("bigint"),
            "etf_ticker": F.coalesce(
                first_match(file_name, "([A-Z]{2,6})"),
                F.substring_index(file_name, ".", 1),
            ),
        }
    ).filter(
        F.col("ext").isin(*rules.TEXT_EXTENSIONS, *rules.WORKBOOK_EXTENSIONS)
        & ~F.lower("path").contains(rules.DOWNLOAD_LOG_NAME)
    )


def find_republished_files(inventory: DataFrame) -> DataFrame:
    """Return inventory files that are byte-identical to a file the same fund published on an earlier run date."""
    join_keys = ["etf_ticker", "digest"]
    digests = inventory.filter(F.col("size_bytes") > 0).select(
        "path",
        "run_date",
        "etf_ticker",
        F.coalesce(F.sha2("content", 256), F.lit("")).alias("digest"),
    )
    first_seen = digests.groupBy(*join_keys).agg(
        F.min(F.struct("run_date", "path")).alias("first")
    )
    return (
        join_lookup(digests, first_seen, join_keys)
        .filter(F.col("run_date") > F.col("first.run_date"))
        .select(
            "path",
            "run_date",
            "etf_ticker",
            F.col("first.run_date").alias("first_run_date"),
            F.col("first.path").alias("first_path"),
            F.datediff("run_date", "first.run_date").alias("age_days"),
        )
    )


def validate_files(raw_files: DataFrame) -> DataFrame:
    """Validate each downloaded file against its own extension, adding ``size_bytes``, ``is_valid`` and ``reason``."""
    validated_df = with_validity(raw_files, F.col("content"), urls.suffix("path"))
    return validated_df.withColumnRenamed("validity", "reason").withColumns(
        {
            "size_bytes": F.length("content").cast("bigint"),
            "is_valid": F.col("reason") == "ok",
        }
    )


def with_validity(df: DataFrame, content: Column, extension: Column) -> DataFrame:
    """Add a ``validity`` column: ``ok``, or the reason ``content`` is not a valid holdings file for ``extension``.

    Servers return errors as very small bodies, HTML pages or JSON, often under the requested file name.
    """
    head_text = F.regexp_extract(
        decode_text(content), rf"^(?:{SPACE}*+[^\r\n]++){{0,{_SAMPLE_LINES}}}", 0
    )
    head_lines = F.array_remove(
        F.transform(split_lines(head_text), lambda line: strip(line)), ""
    )
    sample = F.lower(F.array_join("_opening_lines", ""))
    min_bytes = F.coalesce(
        map_lookup(extension, rules.MIN_BYTES_BY_EXTENSION, "int"),
        F.lit(rules.MIN_FILE_BYTES),
    )
    validity = (
        F.when(F.length(content) < min_bytes, "too_small")
        .when(contains_any(sample, ["<html", "<body"]), "html")
        .when(
            sample.startswith("{") | F.replace(sample, F.lit(" ")).contains('"cusip":'),
            "json_error",
        )
        .when(F.array_size("_opening_lines") < _MIN_TEXT_LINES, "too_few_lines")
        .otherwise("ok")
    )
    return (
        df.withColumn(
            "_opening_lines", F.when(extension.isin(".csv", ".txt"), head_lines)
        )
        .withColumn("validity", validity)
        .drop("_opening_lines")
    )
