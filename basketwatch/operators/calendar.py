"""Helpers for working with the distinct dates in a table.

A table has at most one distinct date per day regardless of its row count, so its dates are the only data
that jobs may collect or broadcast without a size check.
"""

from __future__ import annotations

import logging
from collections.abc import Container, Iterable, Mapping, Sequence
from datetime import date
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwatch.functions.text import collection_literal

log = logging.getLogger(__name__)


class DatePair(NamedTuple):
    """Two dates to compare. If fewer than two are available, both are None and match no rows."""

    newer: date | None
    older: date | None

    @classmethod
    def of(cls, dates: Iterable[date]) -> DatePair:
        """Create a pair from the two most recent ``dates``."""
        latest_dates = sorted(dates, reverse=True)[:2]
        if len(latest_dates) < 2:
            log.warning(
                "Nothing to compare: found %d of the two dates needed.",
                len(latest_dates),
            )
            return cls(None, None)
        return cls(*latest_dates)

    @property
    def dates(self) -> list[date]:
        """Both dates as a list, or an empty list if the pair is empty."""
        return list(self) if self else []

    def __bool__(self) -> bool:
        return self.older is not None


def get_consecutive_date_pairs(
    dates: Iterable[date], end_dates: Container[date]
) -> list[DatePair]:
    """Return the pairs of consecutive ``dates`` whose newer date is in ``end_dates``, oldest first.

    The earliest date has no predecessor, so no pair ends on it.
    """
    return [
        DatePair(newer, older)
        for older, newer in pairwise(sorted(set(dates)))
        if newer in end_dates
    ]


def get_dates_from_pairs(pairs: Iterable[DatePair]) -> list[date]:
    """Return the distinct dates in ``pairs``, oldest first."""
    return sorted({day for pair in pairs for day in pair.dates})


def date_array(dates: Iterable[date]) -> Column:
    """Return ``dates`` as a single ``array<date>`` literal."""
    return collection_literal([str(day) for day in dates], "array<string>").cast(
        "array<date>"
    )


def get_distinct_dates(df: DataFrame, date_col: str = "run_date") -> list[date]:
    """Return the distinct dates in ``date_col``, oldest first."""
    return df.select(F.sort_array(F.collect_set(date_col))).first()[0]


def get_latest_date(df: DataFrame, date_col: str = "run_date") -> date | None:
    """Return the latest date in ``date_col``, or None if ``df`` is empty."""
    return df.select(F.max(date_col)).first()[0]


def with_calendar(df: DataFrame, reference_df: DataFrame, date_col: str) -> DataFrame:
    """Join ``df`` to a calendar built from the distinct dates in ``reference_df``.

    Adds ``day_no`` (zero-based), ``later_days``, ``previous_date`` and ``next_date``.
    """
    day_no = F.col("day_no")
    calendar_df = (
        reference_df.select(F.sort_array(F.collect_set(date_col)).alias("dates"))
        .select("dates", F.posexplode("dates").alias("day_no", date_col))
        .select(
            date_col,
            day_no,
            (F.size("dates") - day_no - 1).alias("later_days"),
            F.get("dates", day_no - 1).alias("previous_date"),
            F.get("dates", day_no + 1).alias("next_date"),
        )
    )
    return df.join(F.broadcast(calendar_df), date_col)


def explode_comparison_sides(df: DataFrame, date_col: str) -> DataFrame:
    """Emit each row as the newer side of its own date's comparison and the older side of the next date's.

    ``df`` must have ``previous_date`` and ``next_date``. Grouping the result by ``date_col`` and a key
    replaces a full outer self-join over all consecutive dates with a single shuffle; ``is_newer``
    identifies the side.
    """
    sides = F.stack(
        F.lit(2),
        F.col(date_col),
        F.col("previous_date"),
        F.lit(True),
        F.col("next_date"),
        F.col(date_col),
        F.lit(False),
    )
    other_cols = [
        name
        for name in df.columns
        if name not in (date_col, "previous_date", "next_date")
    ]
    stacked_df = df.select(
        *other_cols, sides.alias(date_col, "previous_date", "is_newer")
    )
    return stacked_df.dropna(subset=[date_col, "previous_date"])


def explode_comparison_sides_for_pairs(
    df: DataFrame, pairs: Sequence[DatePair], date_col: str = "run_date"
) -> DataFrame:
    """Apply :func:`explode_comparison_sides` to ``pairs`` of consecutive dates, pruning other dates from the scan."""

    def lookup_date(mapping: Mapping[date, date]) -> Column:
        return F.try_element_at(
            F.map_from_arrays(date_array(mapping), date_array(mapping.values())),
            date_col,
        )

    adjacent_dates = {
        "previous_date": lookup_date(
            {pair.newer: pair.older for pair in pairs if pair}
        ),
        "next_date": lookup_date({pair.older: pair.newer for pair in pairs if pair}),
    }
    return explode_comparison_sides(
        df.filter(F.col(date_col).isin(get_dates_from_pairs(pairs))).withColumns(
            adjacent_dates
        ),
        date_col,
    )
