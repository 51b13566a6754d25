"""Column expressions for parsing delimited text.

Spark's CSV reader applies one delimiter and one header position to a whole scan. Issuer files
vary in both, so the delimiter is passed as a column, letting all layouts share one query plan.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketwatch.functions.text import collection_literal, map_lookup

# Candidate delimiters, in tie-break order.
DELIMITERS = (",", "\t", ";", "|")

# Regex templates where {d} is the delimiter. Quantifiers are possessive, so matching needs no backtracking stack.
_OPEN_QUOTE = r'"[^"]*+(?:""[^"]*+)*+'
_CELL_PATTERN = rf'(?:{_OPEN_QUOTE}"|(?!")[^{{d}}\r\n]*+)'
_VALID_RECORD_PATTERN = rf"{_CELL_PATTERN}(?:{{d}}{_CELL_PATTERN})*+(?![^\r\n])"
_MALFORMED_RECORD_PATTERN = rf"(?:{_CELL_PATTERN}{{d}})*+{_OPEN_QUOTE}[^\r\n]*+"
_RECORD_PATTERN = rf'(?=[^\r\n])(?:((?>[^"\r\n]*)(?!")|{_VALID_RECORD_PATTERN})|{_MALFORMED_RECORD_PATTERN})'


def _pattern_for_delimiter(template: str, delimiter: Column) -> Column:
    return map_lookup(
        delimiter, {sep: template.format(d=re.escape(sep)) for sep in DELIMITERS}
    )


def sniff_delimiter(header_line: Column) -> Column:
    """Return the most frequent delimiter in a header line."""

    def sort_key(delimiter: Column, priority: Column) -> Column:
        return F.struct(
            F.length(F.replace(header_line, delimiter)),
            priority,
            delimiter.alias("delimiter"),
        )

    return F.array_min(
        F.transform(collection_literal(list(DELIMITERS), "array<string>"), sort_key)
    )["delimiter"]


def split_records(text: Column, delimiter: Column) -> Column:
    """Split ``text`` into records, allowing line breaks inside quoted cells.

    Empty lines are skipped. A record with malformed or unclosed quotes becomes an empty string.
    """
    return F.regexp_extract_all(
        text, _pattern_for_delimiter(_RECORD_PATTERN, delimiter), 1
    )


def first_record(text: Column, delimiter: Column) -> Column:
    """Return the first record of :func:`split_records` without parsing the rest."""
    return F.call_function(
        "regexp_extract", text, _pattern_for_delimiter(_RECORD_PATTERN, delimiter)
    )


def is_valid_record(record: Column, delimiter: str) -> Column:
    """Check whether ``record`` is a single record with well-formed quoting."""
    return ~record.contains('"') | record.rlike(
        rf"^{_VALID_RECORD_PATTERN.format(d=re.escape(delimiter))}\z"
    )


def ends_inside_quotes(line: Column, delimiter: str) -> Column:
    """Check whether ``line`` is a valid record prefix that ends inside a quoted cell."""
    return line.rlike(
        rf"^(?:{_CELL_PATTERN}{{d}})*+{_OPEN_QUOTE}\z".format(d=re.escape(delimiter))
    )


def cell_count(record: Column, delimiter: str) -> Column:
    """Count the cells in a valid record."""
    cell_pattern = F.lit(f"{_CELL_PATTERN}{{d}}".format(d=re.escape(delimiter)))
    delimiter_count = F.octet_length(record) - F.octet_length(
        F.replace(record, F.lit(delimiter))
    )
    quote_aware_count = F.regexp_count(F.concat(record, F.lit(delimiter)), cell_pattern)
    return F.when(record.contains('"'), quote_aware_count).otherwise(
        delimiter_count + 1
    )


def split_cells(record: Column, delimiter: Column) -> Column:
    """Split a valid record into cells and unquote them."""
    raw_cells = F.regexp_extract_all(
        F.concat(record, delimiter),
        _pattern_for_delimiter(f"({_CELL_PATTERN}){{d}}", delimiter),
        1,
    )
    plain_cells = F.split(record, _pattern_for_delimiter("{d}", delimiter))
    return F.when(record.contains('"'), F.transform(raw_cells, _unquote)).otherwise(
        plain_cells
    )


def _unquote(cell: Column) -> Column:
    inner = F.substr(cell, F.lit(2), F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)
