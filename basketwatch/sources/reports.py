"""Writers for human-readable reports: sorted UTF-8 CSV files with a header row.

The sort is distributed, so a large report spans several part files, ordered by file name. Recurring reports are
partitioned by date, e.g. ``top_holdings/run_date=2026-05-07``. A single query plan writes any number of dates, and
reading the parent folder with Spark returns the report's full history.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwatch.functions.numbers import plain_text
from basketwatch.functions.text import BYTE_ORDER_MARK
from basketwatch.operators.calendar import date_array
from basketwatch.session import materialize, run_concurrently

# Set this session config to "true" to start every report file with a byte order mark, which
# spreadsheet programs use to detect UTF-8.
BYTE_ORDER_MARK_SETTING = "spark.basketwatch.reports.byteOrderMark"

SortOrder = Sequence[Column | str]

# Formats sorted rows for file output only. Must preserve the partition columns.
ReportFormatter = Callable[[DataFrame], DataFrame]


class DatedReport(NamedTuple):
    """The result of :func:`write_dated_report`."""

    dated_rows: DataFrame  # materialized, unformatted rows
    by: Sequence[str]  # partition columns
    counts: dict[date, int]  # row count per date

    @property
    def rows(self) -> DataFrame:
        """The rows for all dates, without the partition columns."""
        return self.dated_rows.drop(*self.by)

    def rows_of(self, day: date) -> DataFrame:
        """Return the rows for a single date."""
        return self.dated_rows.filter(F.col(self.by[0]) == day)


def write_report(
    path: str, df: DataFrame, order_by: SortOrder, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the report at ``path``, or only the partitions present in ``df``, and return the materialized ``df``."""
    df = materialize(df)
    _write(
        _add_byte_order_mark(df.orderBy(*partition_cols, *order_by), partition_cols),
        path,
        partition_cols,
        header=True,
    )
    return df


def write_dated_report(
    path: str,
    df: DataFrame,
    order_by: SortOrder,
    dates: Mapping[str, Sequence[date]],
    formatter: ReportFormatter | None = None,
) -> DatedReport:
    """Overwrite only the partitions listed in ``dates``. Nothing is written if there are no dates.

    ``dates`` maps each partition column to its values, one per report; the first column is the report date.
    A date with no rows gets a header-only file, so stale rows from an earlier run are never left behind.
    """
    partition_cols = list(dates)
    partitions = list(zip(*dates.values(), strict=True))
    if not partitions:
        return DatedReport(df, partition_cols, {})
    df = materialize(df)
    sorted_df = df.orderBy(*partition_cols, *order_by)
    output_df = _add_byte_order_mark(
        formatter(sorted_df) if formatter else sorted_df, partition_cols
    )
    # Safe to collect: at most one count per calendar day.
    row_counts, _ = run_concurrently(
        df.sparkSession,
        lambda: dict(df.groupBy(partition_cols[0]).count().collect()),
        lambda: _write(output_df, path, partition_cols, True),
    )
    if empty_partitions := [
        partition for partition in partitions if partition[0] not in row_counts
    ]:
        _write(
            _build_header_rows(output_df, partition_cols, empty_partitions),
            path,
            partition_cols,
            header=False,
        )
    return DatedReport(
        df,
        partition_cols,
        {day: row_counts.get(day, 0) for day in dates[partition_cols[0]]},
    )


def _add_byte_order_mark(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    df = df.withColumns(
        {column: plain_text(column) for column, dtype in df.dtypes if dtype == "double"}
    )
    if df.sparkSession.conf.get(BYTE_ORDER_MARK_SETTING, "false") != "true":
        return df
    first_col = next(column for column in df.columns if column not in partition_cols)
    return df.withColumnRenamed(first_col, BYTE_ORDER_MARK + first_col)


def _build_header_rows(
    df: DataFrame, partition_cols: Sequence[str], partitions: Sequence[tuple[date, ...]]
) -> DataFrame:
    """Build one row of column names per partition, because Spark does not write empty partitions."""
    partition_values = F.arrays_zip(
        *(
            date_array(days).alias(name)
            for name, days in zip(partition_cols, zip(*partitions))
        )
    )
    header = {
        column: F.lit(column) for column in df.columns if column not in partition_cols
    }
    return (
        df.sparkSession.range(0, 1, 1, 1)
        .select(F.inline(partition_values))
        .withColumns(header)
    )


def _write(
    df: DataFrame, path: str, partition_cols: Sequence[str], header: bool
) -> None:
    writer = (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
    )
    writer.csv(
        path,
        header=header,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
