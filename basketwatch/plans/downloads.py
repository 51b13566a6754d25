"""Download jobs that plan requests and evaluate stored responses. They make no network calls."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwatch import rules
from basketwatch.functions.text import base_name
from basketwatch.operators import manifest as manifests
from basketwatch.operators import responses
from basketwatch.operators.files import validate_files
from basketwatch.operators.skew import join_lookup, top_n_per_group
from basketwatch.plans import inputs
from basketwatch.session import materialize, materialize_columnar, temporary_folder
from basketwatch.sources.tables import FolderPaths, has_table, read_table
from basketwatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_MALFORMED_LINES_SHOWN = 10


def manifest_jobs(
    spark: SparkSession,
    tables: FolderPaths,
    output: str | None = None,
    run_date: date = rules.DOWNLOAD_RUN_DATE,
    strict: bool = False,
    manifest: str | None = None,
) -> DataFrame:
    """Parse the manifest into download jobs with updated URL dates and sanitized file names.

    Malformed lines are saved with their job IDs and logged. With ``strict``, they raise an error.
    """
    return _parse_and_validate_jobs(
        Warehouse(spark, output),
        inputs.manifest_lines(spark, tables, manifest),
        run_date,
        strict,
    )


def malformed_manifest_lines(
    spark: SparkSession, tables: FolderPaths, manifest: str | None = None
) -> DataFrame:
    """List the manifest lines that cannot be parsed into a job, so they can be fixed."""
    return manifests.malformed_entries(inputs.manifest_lines(spark, tables, manifest))


def url_routes(
    spark: SparkSession,
    tables: FolderPaths,
    run_date: date = rules.DOWNLOAD_RUN_DATE,
    manifest: str | None = None,
    portal_host: str = rules.PORTAL_HOST,
    browser_host: str = rules.BROWSER_HOST,
    browser: bool = True,
) -> DataFrame:
    """Classify each job's URL and list its fetch routes in fallback order."""
    routed_jobs = manifests.with_routes(
        _load_jobs(spark, tables, run_date, manifest),
        portal_host,
        browser_host,
        browser,
    )
    return routed_jobs.drop("original_url", "url", "name")


def attempt_plan(
    spark: SparkSession,
    tables: FolderPaths,
    run_date: date = rules.DOWNLOAD_RUN_DATE,
    manifest: str | None = None,
) -> DataFrame:
    """Plan four attempts per job, moving any date in the URL back one weekday on each retry."""
    return manifests.plan_attempts(
        _load_jobs(spark, tables, run_date, manifest), run_date
    )


def pending_jobs(
    spark: SparkSession,
    tables: FolderPaths,
    output: str | None = None,
    run_date: date = rules.DOWNLOAD_RUN_DATE,
    overwrite: bool = False,
    manifest: str | None = None,
    portal_host: str = rules.PORTAL_HOST,
    browser_host: str = rules.BROWSER_HOST,
) -> DataFrame:
    """Save the fetch queue: the jobs that have no valid file among the latest downloads."""
    jobs = manifests.with_routes(
        _load_jobs(spark, tables, run_date, manifest), portal_host, browser_host
    )
    cache = validate_files(inputs.read_latest_raw_files(spark, tables))
    queue = manifests.fetch_queue(
        jobs.select("job_id", "name", "url", "routes"), cache, overwrite
    )
    return Warehouse(spark, output).save("fetch_queue", queue)


def response_classes(
    spark: SparkSession, tables: FolderPaths, portal_host: str = rules.PORTAL_HOST
) -> DataFrame:
    """Classify each stored response as a data file, a web page or an error."""
    classified = responses.classify(
        read_table(spark, tables, "fetch_responses"), portal_host
    )
    return classified.select(*responses.REQUEST_KEY, "is_download", "reason").distinct()


def payload_validity(
    spark: SparkSession,
    tables: FolderPaths,
    output: str | None = None,
    downloads: str | None = None,
) -> DataFrame:
    """Validate every downloaded file and record those that are too small, error pages or nearly empty."""
    validated = validate_files(inputs.raw_files(spark, tables, downloads))
    results = materialize(validated.select("path", "size_bytes", "is_valid", "reason"))
    Warehouse(spark, output).save(
        "invalid_files", results.filter(~F.col("is_valid")).drop("is_valid")
    )
    return results


def payload_file_names(
    spark: SparkSession,
    tables: FolderPaths,
    run_date: date = rules.DOWNLOAD_RUN_DATE,
    manifest: str | None = None,
    portal_host: str = rules.PORTAL_HOST,
) -> DataFrame:
    """Derive a file name for each response, inferring the extension from its headers, URL and content."""
    classified = responses.classify(
        read_table(spark, tables, "fetch_responses"), portal_host
    )
    return responses.derive_file_names(
        classified, _load_jobs(spark, tables, run_date, manifest)
    )


def resolve_downloads(
    spark: SparkSession,
    tables: FolderPaths,
    output: str | None = None,
    run_date: date = rules.DOWNLOAD_RUN_DATE,
    overwrite: bool = False,
    strict: bool = False,
    manifest: str | None = None,
    portal_host: str = rules.PORTAL_HOST,
) -> DataFrame:
    """Save each job's first valid file and write the download log.

    A job that already has a file for this run date is skipped and logged as cached, even if its line has moved in the
    manifest. With ``overwrite`` it is retried, and the existing file is replaced only if the retry succeeds. The
    summary records the number of failed jobs.
    """
    warehouse = Warehouse(spark, output)
    store = warehouse.downloads
    parsed_jobs = _parse_and_validate_jobs(
        warehouse, inputs.manifest_lines(spark, tables, manifest), run_date, strict
    )
    cache = responses.with_job_key(store.read([] if overwrite else [run_date]))
    jobs = manifests.with_job_keys(parsed_jobs).join(
        cache.select("job_key", *responses.OUTCOME_COLUMNS), "job_key", "left"
    )
    jobs = materialize_columnar(jobs.withColumn("is_cached", F.isnotnull("attempt")))
    pending = jobs.filter(~F.col("is_cached")).drop(*responses.OUTCOME_COLUMNS)

    with temporary_folder(spark) as temp_dir:
        requests = read_table(spark, tables, "fetch_responses")
        new_files = materialize_columnar(
            responses.select_files_to_save(requests, pending, run_date, portal_host),
            temp_dir,
        )

        def upsert_files(existing: DataFrame) -> DataFrame:
            unchanged = responses.with_job_key(existing).join(
                new_files, "job_key", "left_anti"
            )
            return unchanged.unionByName(new_files)

        store.merge(new_files, upsert_files)
        attempted = pending.join(
            new_files.select("job_key", *responses.OUTCOME_COLUMNS), "job_key", "left"
        )
        return _write_download_log(
            warehouse,
            "resolve_downloads",
            attempted.unionByName(jobs.filter("is_cached")),
            run_date,
        )


def refresh_download_cache(
    spark: SparkSession,
    tables: FolderPaths,
    output: str | None = None,
    run_date: date = rules.DOWNLOAD_RUN_DATE,
    overwrite: bool = False,
    manifest: str | None = None,
) -> DataFrame:
    """Cache one file per name across run dates, refreshing only missing or invalid entries.

    The cache is keyed by name only, so editing the manifest does not evict files. Returns the outcome for each name.
    """
    lines = inputs.manifest_lines(spark, tables, manifest)
    requests = read_table(spark, tables, "fetch_responses")
    return refresh_saved_files(
        Warehouse(spark, output), tables, lines, requests, run_date, overwrite
    )


def host_reliability(
    spark: SparkSession,
    tables: FolderPaths,
    run_date: date = rules.DOWNLOAD_RUN_DATE,
    manifest: str | None = None,
    portal_host: str = rules.PORTAL_HOST,
) -> DataFrame:
    """Report which issuer hosts succeed on the first attempt, need retries or fail."""
    requests = read_table(spark, tables, "fetch_responses")
    valid_downloads = responses.get_first_valid_downloads(
        responses.classify(requests, portal_host)
    )
    return responses.compute_host_reliability(
        _load_jobs(spark, tables, run_date, manifest), requests, valid_downloads
    )


def refresh_saved_files(
    warehouse: Warehouse,
    tables: FolderPaths,
    lines: DataFrame,
    requests: DataFrame,
    run_date: date,
    overwrite: bool = False,
) -> DataFrame:
    """For each name in the manifest ``lines`` without a valid cached file, save the file from its first successful job.

    A new cache is seeded from the latest ``raw_files`` in ``tables``. With ``overwrite`` every name is retried, and
    the cached file is kept on failure. Returns each ``name`` with its ``job_count``, its ``outcome``, and the
    ``file_name`` and ``size_bytes`` of its valid file.
    """
    store = warehouse.saved_files
    _initialize_cache(warehouse, tables)
    valid_files = (
        store.read()
        .filter("is_valid")
        .withColumn("name", F.explode(manifests.owner_names("file_name")))
    )
    cache = valid_files.groupBy("name").agg(
        F.min(F.struct("file_name", "size_bytes")).alias("cached")
    )
    jobs = materialize_columnar(
        join_lookup(
            _parse_and_validate_jobs(warehouse, lines, run_date, False),
            cache,
            ["name"],
            "left",
        )
    )
    pending = jobs.filter(F.isnull("cached") | F.lit(overwrite)).withColumn(
        "job_key", F.col("name")
    )

    with temporary_folder(warehouse.spark) as temp_dir:
        new_files = top_n_per_group(
            responses.select_files_to_save(requests, pending, run_date),
            ["name"],
            ["job_id"],
            1,
        )
        new_files = materialize_columnar(validate_files(new_files), temp_dir)
        if not new_files.isEmpty():
            store.put(new_files)
        is_new = F.isnotnull("attempt")
        file_cols = {
            name: F.coalesce(name, f"cached.{name}")
            for name in ("file_name", "size_bytes")
        }
        outcomes = jobs.join(
            new_files.select("name", "size_bytes", *responses.OUTCOME_COLUMNS),
            "name",
            "left",
        ).withColumns(
            {
                **file_cols,
                "path": file_cols["file_name"],
                "is_cached": ~is_new & F.isnotnull("cached"),
            }
        )
        _write_download_log(
            warehouse,
            "refresh_download_cache",
            outcomes,
            run_date,
            cached_via="pre-cache",
        )
        outcome = (
            F.when(is_new, "downloaded")
            .when(F.col("is_cached"), "cached")
            .otherwise("failed")
        )
        summary = outcomes.groupBy("name", outcome.alias("outcome"), *file_cols).agg(
            F.count("*").alias("job_count")
        )
        return materialize_columnar(
            summary.select("name", "job_count", "outcome", *file_cols)
        )


def _initialize_cache(warehouse: Warehouse, tables: FolderPaths) -> None:
    """Seed the cache once from the latest downloads, deduplicating by base name and keeping the path that sorts last."""
    if warehouse.summary("cache_started") or not has_table(
        warehouse.spark, tables, "raw_files"
    ):
        return
    files = inputs.read_latest_raw_files(warehouse.spark, tables).withColumn(
        "file_name", base_name("path")
    )
    warehouse.saved_files.put(
        validate_files(top_n_per_group(files, ["file_name"], [F.desc("path")], 1))
    )
    warehouse.summarize("cache_started", source=tables)


def _write_download_log(
    warehouse: Warehouse,
    job_name: str,
    outcomes: DataFrame,
    run_date: date,
    **log_options: str,
) -> DataFrame:
    """Write the download log in manifest order and record its counts. ``saved_path`` is written but not returned."""
    log_rows = responses.build_download_log(outcomes, run_date, **log_options)
    report = warehouse.report(f"download_log/run_date={run_date}", log_rows, ["job_id"])
    total, succeeded = report.select(
        F.count("*"), F.count_if(F.col("ok") == "Y")
    ).first()
    warehouse.summarize(
        job_name, jobs=total, succeeded=succeeded, failed=total - succeeded
    )
    return report.drop("saved_path")


def _load_jobs(
    spark: SparkSession, tables: FolderPaths, run_date: date, manifest: str | None
) -> DataFrame:
    return manifests.parse_jobs(
        inputs.manifest_lines(spark, tables, manifest), run_date
    )


def _parse_and_validate_jobs(
    warehouse: Warehouse, lines: DataFrame, run_date: date, strict: bool
) -> DataFrame:
    malformed = warehouse.save(
        "malformed_manifest_lines", manifests.malformed_entries(lines)
    )
    if first_ids := [
        row.job_id
        for row in malformed.select("job_id")
        .orderBy("job_id")
        .take(_MALFORMED_LINES_SHOWN)
    ]:
        message = f"Malformed manifest lines, first in jobs {first_ids}; all are listed in {warehouse.root.path}."
        if strict:
            raise ValueError(message)
        log.warning(message)
    return manifests.parse_jobs(lines, run_date)
