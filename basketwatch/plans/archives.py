"""Jobs that load folders of CSV files, such as archives from a legacy system.

Unreadable files and malformed rows never fail a job. They are quarantined with a reason and counted in the job summary;
both reflect only the latest load. Every job accepts ``names`` to filter the input files and ``unpack`` to read
compressed ones. A corrupt compressed file does fail the job, before anything is written.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwatch import schemas
from basketwatch.functions.numbers import null_to_zero, positive_or_null
from basketwatch.operators.calendar import with_calendar
from basketwatch.operators.ledger import LEDGER_KEY
from basketwatch.operators.skew import top_n_per_group
from basketwatch.session import materialize_columnar, run_concurrently
from basketwatch.sources import csv_folders
from basketwatch.sources.csv_columns import by_layout
from basketwatch.sources.lines import FileFilter
from basketwatch.sources.warehouse import Warehouse

_READERS = {
    "cleaned": csv_folders.read_cleaned_holdings,
    "snapshot": csv_folders.read_snapshot_archive,
    "ledger": csv_folders.read_ledger_files,
}


def merge_cleaned_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    names: str = "*",
    unpack: bool = False,
) -> DataFrame:
    """Union the funds' cleaned CSV files, whose schemas differ, and overwrite the master table.

    A ``names`` pattern such as ``*_cleaned.csv`` stops backups and earlier merges in the folder from duplicating rows.
    """
    source = csv_folders.read_cleaned_holdings(spark, folder, FileFilter(names, unpack))
    warehouse = Warehouse(spark, output)
    master = warehouse.table("master_holdings", schemas.MASTER_HOLDINGS_SCHEMA)
    _, quarantine_counts = run_concurrently(
        spark,
        lambda: master.overwrite(source.rows),
        lambda: _quarantine_bad_input(warehouse, "cleaned", source),
    )
    warehouse.summarize(
        "merge_cleaned_files", rows=master.read().count(), **quarantine_counts
    )
    return master.read()


def load_snapshot_archive(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    names: str = "*",
    unpack: bool = False,
    since: date | None = None,
    until: date | None = None,
    newest: int | None = None,
    only_new: bool = False,
) -> DataFrame:
    """Load CSV snapshots dated only by their file names, and return row and share totals per date and fund.

    Loads the ``newest`` N dates from ``since`` to ``until`` (all by default), overwriting the stored data for each.
    With ``only_new``, the load is incremental: stored dates are left unchanged and their files are not opened.
    """
    warehouse = Warehouse(spark, output)
    loaded_dates = (
        set(warehouse.snapshots.dates_between(date.min, date.max)) if only_new else ()
    )
    date_filter = csv_folders.DateChoice(since, until, newest, loaded_dates)
    source = csv_folders.read_snapshot_archive(
        spark, folder, FileFilter(names, unpack), date_filter
    )
    filled_rows = source.rows.fillna("", ["etf_ticker", "holding_ticker"])
    rows = filled_rows.withColumn(
        "reported_value", F.coalesce("reported_value", "market_value")
    )
    _, quarantine_counts = run_concurrently(
        spark,
        lambda: warehouse.snapshots.replace_dates(rows),
        lambda: _quarantine_bad_input(warehouse, "snapshot", source),
    )
    warehouse.summarize("load_snapshot_archive", **quarantine_counts)
    snapshots = warehouse.snapshots.read()
    fund_totals = snapshots.groupBy("run_date", "etf_ticker").agg(
        F.count("*").alias("row_count"),
        null_to_zero(F.sum(positive_or_null("shares"))).alias("total_shares"),
    )
    return with_calendar(fund_totals, snapshots, "run_date").select(
        F.col("run_date").alias("snapshot_date"),
        "etf_ticker",
        (F.col("later_days") + 1).alias("date_rank"),
        "row_count",
        "total_shares",
    )


def load_ledger_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    names: str = "*",
    unpack: bool = False,
) -> DataFrame:
    """Upsert ledger CSV files with legacy or current column headers into the typed ledger.

    Rows without a date are rejected. Duplicate keys are resolved in favor of the path that sorts last, and
    conflicting rows are saved to ``overruled_ledger_rows``.
    """
    warehouse = Warehouse(spark, output)
    source = csv_folders.read_ledger_files(spark, folder, FileFilter(names, unpack))
    rows = materialize_columnar(source.rows.fillna("", "holding_ticker"))
    has_date = F.isnotnull("record_date")
    dedup_order = [F.desc(name) for name in rows.columns if name not in LEDGER_KEY]
    deduplicated = top_n_per_group(rows.filter(has_date), LEDGER_KEY, dedup_order, 1)
    # Joining on a struct makes the comparison null-safe.
    row_struct = F.struct(*rows.drop("path").columns).alias("figures")
    conflicting = (
        rows.filter(has_date)
        .select("path", row_struct)
        .join(deduplicated.select(row_struct), "figures", "anti")
    )
    _, rejected_count, overruled_count, quarantine_counts = run_concurrently(
        spark,
        lambda: warehouse.ledger.upsert(
            deduplicated, LEDGER_KEY, replaced=rows.filter(has_date)
        ),
        lambda: warehouse.save("rejected_ledger_rows", rows.filter(~has_date)).count(),
        lambda: warehouse.save(
            "overruled_ledger_rows", conflicting.select("path", "figures.*")
        ).count(),
        lambda: _quarantine_bad_input(warehouse, "ledger", source),
    )
    warehouse.summarize(
        "load_ledger_files",
        rejected_rows=rejected_count,
        overruled_rows=overruled_count,
        **quarantine_counts,
    )
    return warehouse.ledger.read()


def audit_archive_columns(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    names: str = "*",
    unpack: bool = False,
    kind: str = "cleaned",
) -> DataFrame:
    """Report which cells a CSV load would lose, by header layout and column, without loading anything.

    A load parses ``1,200`` or ``n/a`` in a numeric column as null and ignores unrecognized headers, even though
    the row is well-formed. ``kind`` selects the load to audit: ``cleaned``, ``snapshot`` or ``ledger``.
    """
    if kind not in _READERS:
        raise ValueError(f"kind must be one of {', '.join(_READERS)}.")
    column_audit = by_layout(
        _READERS[kind](spark, folder, FileFilter(names, unpack)).audit()
    )
    order_by = [F.desc("lost_cells"), "layout", "place", "column_name"]
    return Warehouse(spark, output).report(
        f"{kind}_archive_columns", column_audit, order_by
    )


def _quarantine_bad_input(
    warehouse: Warehouse, kind: str, found: csv_folders.CsvFolder
) -> dict[str, int]:
    file_count, row_count = run_concurrently(
        warehouse.spark,
        lambda: warehouse.save(f"unreadable_{kind}_files", found.unreadable).count(),
        lambda: warehouse.save(f"damaged_{kind}_rows", found.damaged).count(),
    )
    return {"unreadable_files": file_count, "damaged_rows": row_count}
