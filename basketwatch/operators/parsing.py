"""Parse raw file content into a header position, an as-of date and a table of cells.

Every step is a row-level expression, so files of all layouts are parsed in one stage without
a shuffle, and Spark prunes the steps whose results a job does not use.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwatch import rules
from basketwatch.functions import delimited
from basketwatch.functions.dates import leftmost_date
from basketwatch.functions.numbers import null_to_zero
from basketwatch.functions.text import (
    LINE_BREAK,
    WORD_END,
    WORD_START,
    collection_literal,
    decode_text,
    split_lines,
)
from basketwatch.functions.workbooks import read_first_sheet
from basketwatch.rules import CleaningRules

_PARSED_COLUMNS = (
    "path",
    "run_date",
    "etf_ticker",
    "header_row",
    "header_rows",
    "score",
    "header",
    "table",
    "read_error",
    "lines",
)


def parse_files(
    files: DataFrame,
    cleaning_rules: CleaningRules = CleaningRules(),
    alternative_rules: Sequence[CleaningRules] = (),
) -> DataFrame:
    """Parse the inventory files, returning one row per file with:

    - ``header_row`` and ``score``: the index of the detected header line and its keyword score;
    - ``header``: the header cells, or null;
    - ``table``: the header cells followed by the cells of each record, or null;
    - ``read_error``: the reason ``header`` and ``table`` are null;
    - ``file_date``: the as-of date stated in the file, if any;
    - ``header_rows``: the header row under ``cleaning_rules``, then under each of the ``alternative_rules``.

    Each file is read once, regardless of the number of rule sets. Every other header row detected by the alternative
    rules adds an output row, parsed from that header onward. ``score`` is always computed with ``cleaning_rules``.
    """
    parsed = parse_text_files(files, cleaning_rules, alternative_rules).unionByName(
        parse_workbooks(files, cleaning_rules, alternative_rules)
    )
    return parsed.withColumn("file_date", _extract_as_of_date(F.col("lines"))).drop(
        "lines"
    )


def parse_text_files(
    files: DataFrame,
    cleaning_rules: CleaningRules = CleaningRules(),
    alternative_rules: Sequence[CleaningRules] = (),
) -> DataFrame:
    """Parse the delimited text files in ``files``, returning lowercased ``lines`` instead of ``file_date``."""
    text, body, header_row, delimiter = map(
        F.col, ("text", "body", "header_row", "delimiter")
    )
    header_line = F.get("lines", header_row)
    is_readable = F.isnull("read_error")
    read_error = (
        F.when(~F.is_valid_utf8(F.col("content").cast("string")), "not_utf8")
        .when(header_line == "", "empty_header")
        .when(F.col("header_record") == "", "broken_header")
    )
    records = F.array_remove(delimited.split_records(body, delimiter), "")
    rows = F.transform(records, lambda record: delimited.split_cells(record, delimiter))
    valid_rows = F.filter(rows, lambda cells: F.size(cells) <= F.size("header"))
    decoded = (
        files.filter(F.col("ext").isin(*rules.TEXT_EXTENSIONS))
        .withColumn("text", decode_text("content"))
        .withColumn("lines", split_lines(F.lower(text)))
    )
    return (
        _explode_header_rows(
            decoded,
            lambda depth: _slice_to_depth("lines", depth, beyond=1),
            [cleaning_rules, *alternative_rules],
        )
        .withColumn("delimiter", delimited.sniff_delimiter(header_line))
        .withColumn("body", F.element_at(F.split(text, LINE_BREAK, header_row + 1), -1))
        .withColumn("header_record", delimited.first_record(body, delimiter))
        .withColumn("read_error", read_error)
        .withColumn(
            "header",
            F.when(
                is_readable, delimited.split_cells(F.col("header_record"), delimiter)
            ),
        )
        .withColumn("table", F.when(F.isnotnull("header"), valid_rows))
        .select(*_PARSED_COLUMNS)
    )


def parse_workbooks(
    files: DataFrame,
    cleaning_rules: CleaningRules = CleaningRules(),
    alternative_rules: Sequence[CleaningRules] = (),
) -> DataFrame:
    """Parse workbooks into the same schema as :func:`parse_text_files`. Legacy binary ``.xls`` is not supported."""
    is_xlsx = F.col("ext") == "xlsx"
    header_row = F.col("header_row")

    def grid_to_lines(depth: int, select_cells: Callable[[Column], Column]) -> Column:
        return F.transform(
            _slice_to_depth("grid", depth),
            lambda row: F.lower(F.array_join(select_cells(row), " ")),
        )

    header = F.get("grid", header_row)
    has_header = null_to_zero(F.array_size(header)) > 0
    non_empty_rows = F.filter(
        "grid", lambda cells, index: (index >= header_row) & (F.size(cells) > 0)
    )
    output_columns = {
        "header": F.when(has_header, header),
        "table": F.when(
            has_header,
            F.transform(
                non_empty_rows, lambda cells: F.slice(cells, 1, F.size(header))
            ),
        ),
        "read_error": F.when(~is_xlsx, "old_workbook_format")
        .when(F.isnull("grid"), "broken_workbook")
        .when(~has_header, "empty_header"),
        "lines": grid_to_lines(
            rules.DATE_SHEET_ROWS, lambda row: F.array_remove(row, "")
        ),
    }
    workbooks = files.filter(F.col("ext").isin(*rules.WORKBOOK_EXTENSIONS))
    sheets = workbooks.withColumn(
        "grid", read_first_sheet(F.when(is_xlsx, F.col("content")))
    )
    with_headers = _explode_header_rows(
        sheets,
        lambda depth: grid_to_lines(depth, lambda row: row),
        [cleaning_rules, *alternative_rules],
    )
    return with_headers.withColumns(output_columns).select(*_PARSED_COLUMNS)


def explode_table_rows(parsed: DataFrame) -> DataFrame:
    """Explode each table into a header row (``row_no`` 0) and data rows, padding ``cells`` to the header width."""
    tables = parsed.select("path", "table", F.size("header").alias("width"))
    rows = tables.select(
        "path", "width", F.posexplode_outer("table").alias("row_no", "cells")
    )
    padding = F.array_repeat(F.lit(""), F.col("width") - F.size("cells"))
    return rows.dropna(subset="row_no").select(
        "path", "row_no", F.concat("cells", padding).alias("cells")
    )


def _slice_to_depth(column_name: str, depth: int, beyond: int = 0) -> Column:
    """Return the first ``depth + beyond`` elements of an array column, or all of them if ``depth`` is unlimited."""
    if depth < 0:
        raise ValueError(
            f"A search depth is a number of rows, or {rules.UNLIMITED_DEPTH} for all."
        )
    return (
        F.col(column_name)
        if depth == rules.UNLIMITED_DEPTH
        else F.slice(column_name, 1, depth + beyond)
    )


def _explode_header_rows(
    files: DataFrame,
    get_lines: Callable[[int], Column],
    rule_sets: Sequence[CleaningRules],
) -> DataFrame:
    """Return one row per file and distinct ``header_row`` detected by the rule sets within their search depths."""
    search_configs = [
        (tuple(rule_set.header_keywords), rule_set.header_depth)
        for rule_set in rule_sets
    ]
    column_names = {
        config: f"header_row_{index}" for index, config in enumerate(search_configs)
    }
    # Each search overwrites the score, so iterate in reverse to keep the first rule set's score.
    for (keywords, depth), name in reversed(column_names.items()):
        files = _with_header_row(files, get_lines(depth), keywords).withColumn(
            name, F.col("header_row")
        )
    files = files.withColumn(
        "header_rows", F.array(*(column_names[config] for config in search_configs))
    )
    if len(column_names) == 1:
        return files
    return files.withColumn(
        "header_row", F.explode_outer(F.array_distinct("header_rows"))
    )


def _with_header_row(
    files: DataFrame, lines: Column, keywords: Sequence[str]
) -> DataFrame:
    """Score each lowercased line by its distinct keyword matches and use the first top-scoring line as the header."""
    unique_keywords = sorted({keyword.lower() for keyword in keywords})
    patterns = collection_literal(
        [f"{WORD_START}{re.escape(keyword)}{WORD_END}" for keyword in unique_keywords],
        "array<string>",
    )

    def score_line(line: Column) -> Column:
        def matches_keyword(keyword: Column, index: Column) -> Column:
            # The substring check short-circuits the regex for nearly all lines.
            return F.contains(line, keyword) & F.regexp_like(
                line, F.get(patterns, index)
            )

        return F.size(
            F.filter(
                collection_literal(unique_keywords, "array<string>"), matches_keyword
            )
        )

    score = null_to_zero(F.array_max("scores"))
    header_row = null_to_zero(
        F.when(score >= rules.MIN_HEADER_SCORE, F.array_position("scores", score) - 1)
    )
    scored = files.withColumn("scores", F.transform(lines, score_line))
    return scored.withColumns({"score": score, "header_row": header_row.cast("int")})


def _extract_as_of_date(lines: Column) -> Column:
    """Return the first valid date on a lowercased line that has a date keyword and no excluded keyword."""
    date_lines = F.filter(
        lines,
        lambda line: _contains_any(line, rules.DATE_KEYWORDS)
        & ~_contains_any(line, rules.DATE_EXCLUDE_KEYWORDS),
    )
    return F.get(F.array_compact(F.transform(date_lines, leftmost_date)), 0)


def _contains_any(line: Column, phrases: Sequence[str]) -> Column:
    return F.exists(
        collection_literal(list(phrases), "array<string>"),
        lambda phrase: F.contains(line, phrase),
    )
