"""Weekday (Monday to Friday) arithmetic and parsing of issuer date formats."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketwatch.functions.text import SPACE, to_column, map_lookup

_REFERENCE_MONDAY = date(1970, 1, 5)
_SECONDS_PER_DAY = 86400

# Date formats used by issuers: 6-May-2026; May 6, 2026; 2026-05-06; 5/6/2026.
DATE_PATTERNS = (
    r"\d{1,2}-[A-Za-z]{3}-\d{2,4}",
    rf"[A-Za-z]{{3,9}}{SPACE}+\d{{1,2}},?{SPACE}+\d{{2,4}}",
    r"\d{4}-\d{2}-\d{2}",
    r"\d{1,2}/\d{1,2}/\d{2,4}",
)
# Applied in sequence to normalize a lowercase date string to year-month-day order.
_ISO_ORDER_REWRITES = (
    (r"^(\d+)-([a-z]+)-(\d+)", "$3-$2-$1"),
    (r"^([a-z]+)\D+(\d+)\D+(\d+)", "$3-$1-$2"),
    (r"^(0?\d|1[012])/(\d+)/(\d+)", "$3-$1-$2"),
    (r"^(\d+)/(\d+)/(\d+)", "$3-$2-$1"),
    (r"^\d\d-", "20$0"),
    (r"^0000-.*", ""),
)
_MONTH_NAMES = "january february march april may june july august september october november december".split()
_MONTHS = {
    **{
        alias: number
        for number, name in enumerate(_MONTH_NAMES, 1)
        for alias in (name, name[:3])
    },
    "sept": 9,
}


def weekdays_before(day: date, count: int) -> list[date]:
    """Return the last ``count`` weekdays before ``day``, most recent first."""
    candidates = (day - timedelta(days=offset) for offset in range(1, 3 * count + 1))
    return [candidate for candidate in candidates if candidate.weekday() < 5][:count]


def previous_weekday(day: Column | str) -> Column:
    """Return the last weekday before ``day``. Does not account for holidays."""
    weekday = F.weekday(day)
    return F.date_sub(day, F.when(weekday == 0, 3).when(weekday == 6, 2).otherwise(1))


def weekday_lag(start: Column | str, end: Column | str) -> Column:
    """Count weekdays from ``start`` (inclusive) to ``end`` (exclusive); negative if ``start`` is later."""
    reverse_offset = (to_column(start) > to_column(end)).cast("int")

    def count_weekdays_until(day: Column | str) -> Column:
        days = F.datediff(day, F.lit(_REFERENCE_MONDAY)) + reverse_offset
        return 5 * F.floor(days / 7) + F.least(F.pmod(days, F.lit(7)), F.lit(5))

    return (count_weekdays_until(end) - count_weekdays_until(start)).cast("int")


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing ``day``."""
    return F.date_sub(day, F.weekday(day))


def utc_date(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(moment) / _SECONDS_PER_DAY).cast("int")
    )


def leftmost_date(line: Column) -> Column:
    """Parse the first date-like substring of ``line``; null if it is missing or not a valid date.

    Slash-separated dates are read month first unless that is impossible. Two-digit years are read as 20xx.
    """
    date_str = F.lower(F.regexp_extract(line, "|".join(DATE_PATTERNS), 0))
    for pattern, replacement in _ISO_ORDER_REWRITES:
        date_str = F.regexp_replace(date_str, pattern, replacement)
    date_parts = F.transform(
        F.split(date_str, "-"), lambda part: F.coalesce(map_lookup(part, _MONTHS), part)
    )
    return F.array_join(date_parts, "-").try_cast("date")
