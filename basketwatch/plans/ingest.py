"""The holdings cleaning job and diagnostic reports on the downloaded files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwatch import rules
from basketwatch.operators import cleaning, files, freshness, layouts, parsing
from basketwatch.operators.aliases import suggest_aliases
from basketwatch.operators.calendar import get_distinct_dates
from basketwatch.operators.identity import resolve_identities
from basketwatch.operators.trials import evaluate_rule_trials
from basketwatch.plans import inputs
from basketwatch.rules import CleaningRules
from basketwatch.session import (
    materialize,
    materialize_columnar,
    run_concurrently,
    temporary_folder,
)
from basketwatch.sources.folders import read_download_folder
from basketwatch.sources.tables import FolderPaths, read_header_aliases, read_table
from basketwatch.sources.warehouse import Warehouse


def clean_holdings_files(
    spark: SparkSession,
    tables: FolderPaths,
    output: str | None = None,
    downloads: str | None = None,
    junk: Sequence[str] = rules.JUNK_TICKER_FRAGMENTS,
    aliases: Mapping[str, str] | None = None,
    header_keywords: Sequence[str] = rules.HEADER_KEYWORDS,
    header_depth: int = rules.HEADER_DEPTH,
) -> DataFrame:
    """Parse issuers' text files and workbooks into one typed holdings table, upserted by run date and fund.

    A rerun overwrites only the funds in its input. Unusable files are quarantined and never fail the run. ``aliases``
    extends the alias table, and a ``header_depth`` of 0 searches the whole file for the header.
    """
    warehouse = Warehouse(spark, output)
    records = _load_records(
        spark,
        tables,
        downloads,
        CleaningRules(junk, aliases or {}, header_keywords, header_depth),
    )
    with temporary_folder(spark) as temp_dir:
        store_cleaned(warehouse, materialize_columnar(records, temp_dir))
    return warehouse.cleaned.read()


def freshness_report(
    spark: SparkSession,
    tables: FolderPaths,
    output: str | None = None,
    downloads: str | None = None,
    junk: Sequence[str] = rules.JUNK_TICKER_FRAGMENTS,
    aliases: Mapping[str, str] | None = None,
    header_keywords: Sequence[str] = rules.HEADER_KEYWORDS,
    header_depth: int = rules.HEADER_DEPTH,
) -> DataFrame:
    """Report each file's as-of date, its row count, and whether it is fresh and readable."""
    records = _load_records(
        spark,
        tables,
        downloads,
        CleaningRules(junk, aliases or {}, header_keywords, header_depth),
    )
    return write_freshness_report(
        Warehouse(spark, output), cleaning.file_outcomes(records)
    )


def rejected_rows_audit(
    spark: SparkSession,
    tables: FolderPaths,
    output: str | None = None,
    downloads: str | None = None,
    junk: Sequence[str] = rules.JUNK_TICKER_FRAGMENTS,
    aliases: Mapping[str, str] | None = None,
    header_keywords: Sequence[str] = rules.HEADER_KEYWORDS,
    header_depth: int = rules.HEADER_DEPTH,
) -> DataFrame:
    """Quarantine every rejected record with its rejection reason, so incorrectly dropped holdings can be found."""
    records = _load_records(
        spark,
        tables,
        downloads,
        CleaningRules(junk, aliases or {}, header_keywords, header_depth),
    )
    rejected = cleaning.rejected_records(records)
    quarantine = Warehouse(spark, output).table(
        "rejected_records", rejected.schema, by_date="run_date"
    )
    dates = get_distinct_dates(inputs.raw_files(spark, tables, downloads))
    quarantine.replace_dates(rejected, dates)
    return quarantine.read(dates).drop("run_date")


def cleaning_rule_trial(
    spark: SparkSession,
    tables: FolderPaths,
    downloads: str | None = None,
    trials: Mapping[str, Mapping[str, object]] = rules.EXAMPLE_TRIALS,
    current: Mapping[str, object] | None = None,
) -> DataFrame:
    """Dry-run proposed cleaning rules on all downloads and report which files each would fix, break or change.

    Each entry in ``trials`` overrides any of ``junk``, ``aliases``, ``header_keywords`` and ``header_depth``.
    ``current`` specifies the active settings where they differ from the defaults. No stored data is modified.
    """
    current_rules = CleaningRules(**(current or {}))
    proposed_rules = {
        name: current_rules._replace(**overrides) for name, overrides in trials.items()
    }
    readable_files = _load_inventory(spark, tables, downloads).filter(
        F.col("ext") != "xls"
    )
    return evaluate_rule_trials(
        readable_files,
        read_header_aliases(spark, tables),
        current_rules,
        proposed_rules,
    )


def unusable_files(
    spark: SparkSession, tables: FolderPaths, downloads: str | None = None
) -> DataFrame:
    """List the files that produce no holdings, with the reason for each."""
    return cleaning.unusable_files(
        materialize(cleaning.file_outcomes(_load_records(spark, tables, downloads)))
    )


def raw_file_inventory(
    spark: SparkSession, tables: FolderPaths, downloads: str | None = None
) -> DataFrame:
    """List the downloaded files eligible for cleaning, with the fund ticker of each."""
    raw_files = (
        read_download_folder(spark, downloads)
        if downloads
        else read_table(spark, tables, "raw_files")
    )
    return files.build_inventory(raw_files).select(
        "path", "run_date", "ext", "size_bytes", "etf_ticker"
    )


def header_row_detection(
    spark: SparkSession,
    tables: FolderPaths,
    downloads: str | None = None,
    header_keywords: Sequence[str] = rules.HEADER_KEYWORDS,
    header_depth: int = rules.HEADER_DEPTH,
) -> DataFrame:
    """Detect the header row of each holdings file, skipping a variable-length preamble."""
    readable_files = _load_inventory(spark, tables, downloads).filter(
        F.col("ext") != "xls"
    )
    header_rules = CleaningRules(
        header_keywords=header_keywords, header_depth=header_depth
    )
    return parsing.parse_files(readable_files, header_rules).select(
        "path", "header_row", "score"
    )


def delimited_file_rows(
    spark: SparkSession, tables: FolderPaths, downloads: str | None = None
) -> DataFrame:
    """Parse text files with differing delimiters, preambles and quoting into rows of cells."""
    return parsing.explode_table_rows(
        parsing.parse_text_files(_load_inventory(spark, tables, downloads))
    )


def workbook_rows(
    spark: SparkSession,
    tables: FolderPaths,
    output: str | None = None,
    downloads: str | None = None,
) -> DataFrame:
    """Read the first sheet of every workbook into rows of cells and save the list of unreadable workbooks."""
    parsed = parsing.parse_workbooks(_load_inventory(spark, tables, downloads))
    parsed = materialize(parsed.select("path", "header", "table", "read_error"))
    Warehouse(spark, output).save(
        "unreadable_workbooks", parsed.select("path", "read_error").dropna()
    )
    return parsing.explode_table_rows(parsed)


def file_as_of_dates(
    spark: SparkSession, tables: FolderPaths, downloads: str | None = None
) -> DataFrame:
    """Extract the as-of date from each holdings file."""
    return parsing.parse_files(_load_inventory(spark, tables, downloads)).select(
        "path", "file_date"
    )


def header_column_mapping(
    spark: SparkSession, tables: FolderPaths, downloads: str | None = None
) -> DataFrame:
    """Map each file's headers to the standard fields, showing which are used, shadowed or unknown."""
    return layouts.column_mapping(_load_layouts(spark, tables, downloads))


def layout_drift(
    spark: SparkSession, tables: FolderPaths, downloads: str | None = None
) -> DataFrame:
    """Detect schema drift in each fund's files between runs and report which fields were lost."""
    return layouts.layout_changes(_load_layouts(spark, tables, downloads))


def republished_files(spark: SparkSession, tables: FolderPaths) -> DataFrame:
    """Find downloads that are byte-identical to an earlier day's file, to detect staleness even in undated files."""
    return files.find_republished_files(
        files.build_inventory(read_table(spark, tables, "raw_files"))
    )


def header_alias_suggestions(
    spark: SparkSession, tables: FolderPaths, downloads: str | None = None
) -> DataFrame:
    """Suggest a standard field for each unknown header, to help map new file layouts."""
    return suggest_aliases(
        parsing.parse_files(_load_inventory(spark, tables, downloads)),
        read_header_aliases(spark, tables),
    )


def security_identity_resolution(
    spark: SparkSession, tables: FolderPaths, downloads: str | None = None
) -> DataFrame:
    """Link the tickers and identifiers that different issuers use for the same security."""
    return resolve_identities(
        cleaning.surviving_records(_load_records(spark, tables, downloads))
    )


def store_cleaned(warehouse: Warehouse, records: DataFrame) -> None:
    """Upsert the cleaned rows, their source files and the unusable files from classified, materialized ``records``."""
    deliveries = materialize_columnar(cleaning.deliveries(records))
    upsert_key = ["run_date", "etf_ticker"]
    processed_files = records.filter(F.col("row_no") == 0)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.cleaned.upsert(
            cleaning.cleaned_holdings(records, deliveries),
            upsert_key,
            replaced=deliveries,
        ),
        lambda: warehouse.deliveries.upsert(
            deliveries, upsert_key, replaced=deliveries
        ),
        lambda: warehouse.unusable_files.upsert(
            cleaning.unusable_files(records),
            ["run_date", "path"],
            replaced=processed_files,
        ),
    )


def replace_cleaned(
    warehouse: Warehouse, records: DataFrame, outcomes: DataFrame, dates: Sequence[date]
) -> None:
    """Like :func:`store_cleaned`, but overwrite the partitions for ``dates`` instead of upserting.

    ``records`` must cover all files for those dates. File-level data comes from the materialized ``outcomes``.
    """
    processed_files = cleaning.file_rows(outcomes)
    deliveries = materialize_columnar(cleaning.deliveries(processed_files))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.cleaned.replace_dates(
            cleaning.cleaned_holdings(records, deliveries), dates
        ),
        lambda: warehouse.deliveries.replace_dates(deliveries, dates),
        lambda: warehouse.unusable_files.replace_dates(
            cleaning.unusable_files(processed_files), dates
        ),
    )


def write_freshness_report(warehouse: Warehouse, outcomes: DataFrame) -> DataFrame:
    """Write one freshness report per run date from the file ``outcomes``, listing files that need attention first."""
    statuses = freshness.assign_file_status(outcomes)
    return warehouse.report(
        "freshness",
        statuses,
        [freshness.status_sort_key(), "etf_ticker", "path"],
        by_date="run_date",
    )


def _load_inventory(
    spark: SparkSession, tables: FolderPaths, downloads: str | None
) -> DataFrame:
    return files.build_inventory(inputs.raw_files(spark, tables, downloads))


def _load_layouts(
    spark: SparkSession, tables: FolderPaths, downloads: str | None
) -> DataFrame:
    return layouts.file_layouts(
        parsing.parse_files(_load_inventory(spark, tables, downloads)),
        read_header_aliases(spark, tables),
    )


def _load_records(
    spark: SparkSession,
    tables: FolderPaths,
    downloads: str | None,
    cleaning_rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    raw_files = inputs.raw_files(spark, tables, downloads)
    return cleaning.read_records(
        raw_files, read_header_aliases(spark, tables), cleaning_rules
    )
