"""Fuzz the text-parsing expressions against the standard library using synthetic, mostly malformed input."""

import json
import random
from urllib.parse import urljoin

from basketwatch.functions import urls
from basketwatch.operators import files, parsing
from basketwatch.sources.tables import read_table
from tests.by_hand.files import ParsedFile
from tests.comparing import assert_rows_equal
from tests.support import may_timestamp, may, read_table_rows


def generate_random_texts(tokens, count, max_tokens):
    rng = random.Random(count)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    ]


def parse_with_spark_and_reference(spark, tables, texts):
    path = tables.add_files(may(7), {f"{i}.csv": text for i, text in enumerate(texts)})
    parsed_df = parsing.parse_files(
        files.build_inventory(read_table(spark, path, "raw_files"))
    )
    return parsed_df, [
        ParsedFile(row, {}) for row in read_table_rows(path, "raw_files")
    ]


def test_csv_quoting_and_line_breaks_match_reference(spark, tables):
    tokens = [*'""",,,;|\t\n\n\r a\\\u2028', "\r\n", "字", "Ticker", "name"]
    parsed_df, reference_files = parse_with_spark_and_reference(
        spark, tables, generate_random_texts(tokens, 4000, 30)
    )
    expected = [
        (file.path, row_no, cells)
        for file in reference_files
        for row_no, cells in enumerate(file.table)
    ]
    assert_rows_equal(parsing.explode_table_rows(parsed_df), expected)


def test_date_parsing_matches_reference(spark, tables):
    tokens = [
        *"--//  ,5",
        "13",
        "06",
        "31",
        "2026",
        "26",
        "May",
        "sept",
        "February",
        "x",
        "5/6/",
        "-May-",
        "2026-",
    ]
    parsed_df, reference_files = parse_with_spark_and_reference(
        spark,
        tables,
        [f"as of {text}" for text in generate_random_texts(tokens, 6000, 12)],
    )
    assert sum(file.file_date is not None for file in reference_files) > 300
    assert_rows_equal(
        parsed_df.select("path", "file_date"),
        [(file.path, file.file_date) for file in reference_files],
    )


def test_relative_url_resolution_matches_urljoin(spark):
    paths = [
        text.rstrip("/") + suffix
        for text in generate_random_texts(["a/", "./", "../", ".b/"], 300, 6)
        for suffix in ("", "?q/..")
    ]
    cases = [
        (base, path)
        for base in ("https://x.example", "https://x.example/c/d/e?f")
        for path in paths
    ]
    resolved_df = spark.createDataFrame(cases, "base string, link string").select(
        "*", urls.resolve_url("base", "link")
    )
    assert_rows_equal(resolved_df, [(*case, urljoin(*case)) for case in cases])
