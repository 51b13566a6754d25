"""Text expressions: Unicode-aware stripping, phrase search and lenient decoding."""

from __future__ import annotations

import json
import operator
import re
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# All characters with the Unicode White_Space property. Spark's built-in trim only removes U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
BYTE_ORDER_MARK = "\ufeff"

# Regex fragments, defined explicitly because \s and \b behave differently across Java versions.
SPACE = r"\p{IsWhite_Space}"
WORD_START = r"(?<![\p{L}\p{N}_])"
WORD_END = r"(?![\p{L}\p{N}_])"
LINE_BREAK = r"\r\n|\r|\n"


def to_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normal_ticker(ticker: Column | str) -> Column:
    """Normalize a ticker for comparison across issuers by stripping and uppercasing it."""
    ticker = to_column(ticker)
    # Stripping costs more than scanning, so skip it when both ends are printable, non-space ASCII.
    is_stripped = ticker.between("!", "~") & F.substring(
        ticker.cast("binary"), -1, 1
    ).between(b"!", b"~")
    return F.upper(F.when(is_stripped, ticker).otherwise(strip(ticker)))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(to_column(text), F.lit(""))


def first_match(text: Column | str, pattern: str) -> Column:
    """Return group 1 of the first match of ``pattern``, or null if there is no match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)


def build_phrase_pattern(phrases: Iterable[str]) -> str:
    """Build a regex that matches any of the literal phrases. It never matches if ``phrases`` is empty."""
    return f"(?:{'|'.join(map(re.escape, phrases)) or '(?!)'})"


def contains_any(text: Column, phrases: Iterable[str]) -> Column:
    """Check whether ``text`` contains any of the phrases (case-sensitive)."""
    return reduce(
        operator.or_,
        (F.contains(text, F.lit(phrase)) for phrase in phrases),
        F.lit(False),
    )


def contains_any_ignore_case(text: Column | str, phrases: Iterable[str]) -> Column:
    """Check whether ``text`` contains any of the phrases (case-insensitive)."""
    return to_column(text).rlike(f"(?iu){build_phrase_pattern(phrases)}")


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build a single literal from a list or dict. ``lit`` would make one JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def map_lookup(
    key: Column, mapping: Mapping[str, object], value_type: str = "string"
) -> Column:
    """Look up ``key`` in a small constant mapping; null if it is missing."""
    return F.try_element_at(
        collection_literal(dict(mapping), f"map<string, {value_type}>"), key
    )


def split_lines(text: Column) -> Column:
    """Split ``text`` into lines. Literal replacements are several times faster than a regex split."""
    line_feed = F.lit("\n")
    return F.split(
        F.replace(F.replace(text, F.lit("\r\n"), line_feed), F.lit("\r"), line_feed),
        line_feed,
    )


def base_name(path: Column | str) -> Column:
    """Return the part of a path after its last slash."""
    return F.substring_index(path, "/", -1)


def decode_text(content: Column | str) -> Column:
    """Decode bytes as UTF-8, dropping a leading byte order mark and any invalid bytes."""
    content = to_column(content)
    bom = BYTE_ORDER_MARK.encode()
    has_bom = F.substring(content, 1, len(bom)) == F.lit(bom)
    text = (
        F.when(has_bom, F.substr(content, F.lit(len(bom) + 1)))
        .otherwise(content)
        .cast("string")
    )
    # Invalid bytes are converted to U+FFFD and removed. To preserve any U+FFFD already in the text,
    # temporarily swap it for the noncharacter U+FFFF.
    replacement = F.lit("\ufffd")
    placeholder = F.lit("\uffff")
    repaired = F.replace(
        F.make_valid_utf8(F.replace(text, replacement, placeholder)), replacement
    )
    return F.coalesce(
        F.try_validate_utf8(text), F.replace(repaired, placeholder, replacement)
    )
