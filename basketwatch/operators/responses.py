"""Classify stored HTTP responses, derive file names and report the outcome of each download job."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwatch import rules
from basketwatch.functions import urls
from basketwatch.functions.numbers import null_to_zero
from basketwatch.functions.text import (
    contains_any,
    first_match,
    contains_any_ignore_case,
    null_to_empty,
    strip,
)
from basketwatch.operators.costly_rows import filter_without_pushdown
from basketwatch.operators.files import with_validity
from basketwatch.operators.links import with_base_score
from basketwatch.operators.manifest import is_dated, with_attempt_url
from basketwatch.operators.skew import top_n_per_group

REQUEST_KEY = ["job_id", "attempt", "seq"]

# Columns that describe a job's file in the download log.
OUTCOME_COLUMNS = ("path", "attempt", "file_name", "file_url", "kind")

_MAX_BYTES_PER_CHARACTER = 4
_MIN_HEADER_COMMAS = 5


def classify(responses: DataFrame, portal_host: str = rules.PORTAL_HOST) -> DataFrame:
    """Add an ``is_download`` flag, its ``reason`` and the file ``extension`` to each response.

    A job's entry page (kind ``entry``) is searched for links unless it is clearly a file. For followed
    links, the content takes precedence over the URL and status code, since issuers get both wrong.
    """
    is_csv = F.col("looks_like_csv")
    is_file = F.col("is_binary_type") | F.col("is_file_url")
    is_error = F.col("status").between(400, 599)
    entry_reason = (
        F.when(is_error, "http_error")
        .when(is_file, "file")
        .when(is_csv, "csv")
        .otherwise("page")
    )
    reason = (
        F.when(F.isnull("status"), "no_response")
        .when(F.col("kind") == "entry", entry_reason)
        .when(is_csv, "csv")
        .when(F.col("looks_like_html"), "html")
        .when(is_file, "file")
        .when(F.col("base_score") >= rules.RESPONSE_SCORE_THRESHOLD, "high_score")
        .otherwise("not_download")
    )
    with_file_url = responses.withColumn(
        "file_url", urls.strip_fragment(null_to_empty("final_url"))
    )
    return (
        with_base_score(
            with_file_url,
            F.col("file_url"),
            F.lit(""),
            F.col("content_type"),
            portal_host,
        )
        .transform(_with_content_flags)
        .transform(_with_extension)
        .select(*responses.columns, "file_url", "extension", reason.alias("reason"))
        .withColumn("is_download", F.col("reason").isin("csv", "file", "high_score"))
    )


def _with_content_flags(responses: DataFrame) -> DataFrame:
    """Add flags for whether the start of a text response looks like a holdings CSV or an HTML page."""
    preview_bytes = F.substring(
        "body", 1, rules.PREVIEW_CHARACTERS * _MAX_BYTES_PER_CHARACTER
    )
    preview_text = F.substring(
        F.make_valid_utf8(preview_bytes.cast("string")), 1, rules.PREVIEW_CHARACTERS
    )
    csv_header_pattern = (
        rf"^(?=[^\r\n]*?(?:Ticker|Weight))(?:[^,\r\n]*+,){{{_MIN_HEADER_COMMAS}}}"
    )
    preview = F.col("preview")
    content_flags = {
        "looks_like_csv": contains_any(preview, rules.CSV_MARKERS)
        | preview.rlike(csv_header_pattern),
        "looks_like_html": contains_any(F.col("html_preview"), rules.HTML_MARKERS),
    }
    return (
        responses.withColumn(
            "preview",
            null_to_empty(
                F.when(
                    contains_any_ignore_case("content_type", ["text", "csv"]),
                    preview_text,
                )
            ),
        )
        .withColumn(
            "html_preview",
            F.lower(F.substring(preview, 1, rules.HTML_PREVIEW_CHARACTERS)),
        )
        .withColumns(content_flags)
    )


def _with_extension(responses: DataFrame) -> DataFrame:
    """Infer the extension from the Content-Disposition file name, URL, content or content type, in that order."""
    disposition_file_name = F.coalesce(
        urls.percent_decode(
            first_match("content_disposition", r"(?i)filename\*=UTF-8''([^;]+)")
        ),
        first_match("content_disposition", r'(?i)filename="?([^";]+)'),
    )
    extension_hints = {
        "offered_name": disposition_file_name,
        "url_suffix": urls.suffix(urls.percent_decode(urls.path("file_url"))),
    }
    inferred_extension = (
        F.when(F.isnotnull("offered_name"), urls.suffix(strip("offered_name")))
        .when(F.col("url_suffix").isin(*rules.DOWNLOAD_EXTENSIONS), F.col("url_suffix"))
        .when(F.col("is_portal_download") | F.col("looks_like_csv"), ".csv")
        .when(contains_any_ignore_case("content_type", ["pdf"]), ".pdf")
        .when(contains_any_ignore_case("content_type", ["csv"]), ".csv")
        .when(
            contains_any_ignore_case(
                "content_type", ["sheet", "excel", "officedocument"]
            ),
            ".xlsx",
        )
    )
    return responses.withColumns(extension_hints).withColumn(
        "extension", F.coalesce(inferred_extension, F.lit(".bin"))
    )


def derive_file_names(classified: DataFrame, jobs: DataFrame) -> DataFrame:
    """Derive the output file name for each distinct request that received a response."""
    completed_requests = (
        classified.filter(F.col("status").isNotNull())
        .select(*REQUEST_KEY, "extension")
        .distinct()
    )
    return completed_requests.join(jobs, "job_id").select(
        *REQUEST_KEY, F.concat("name", "extension").alias("file_name")
    )


def get_first_valid_downloads(
    classified: DataFrame, max_attempts: int = rules.DOWNLOAD_ATTEMPTS
) -> DataFrame:
    """Return each job's earliest download that passes validation for its file extension."""
    within_attempt_limit = classified.filter(
        F.col("attempt").between(0, max_attempts - 1)
    )
    downloads = filter_without_pushdown(within_attempt_limit, F.col("is_download"))
    with_validity_status = with_validity(
        downloads, F.coalesce("body", F.lit(b"")), F.col("extension")
    )
    valid_downloads = filter_without_pushdown(
        with_validity_status, F.col("validity") == "ok"
    )
    return top_n_per_group(valid_downloads, ["job_id"], ["attempt", "seq"], 1)


def select_files_to_save(
    responses: DataFrame,
    jobs: DataFrame,
    run_date: date,
    portal_host: str = rules.PORTAL_HOST,
) -> DataFrame:
    """Return the first valid download of each job in ``jobs`` as a raw file, ignoring responses of other jobs.

    Each file goes in a directory named after its ``job_key``, because job names are not unique.
    """
    job_responses = responses.join(jobs.select("job_id", "job_key", "name"), "job_id")
    file_name = F.concat("name", "extension")
    return get_first_valid_downloads(classify(job_responses, portal_host)).select(
        F.concat_ws("/", F.lit(f"downloads/{run_date}"), "job_key", file_name).alias(
            "path"
        ),
        F.lit(run_date).alias("run_date"),
        F.col("body").alias("content"),
        F.col("fetched_at").alias("saved_at"),
        "job_id",
        "job_key",
        "name",
        "attempt",
        file_name.alias("file_name"),
        "file_url",
        "kind",
    )


def with_job_key(saved_files: DataFrame) -> DataFrame:
    """Add the ``job_key`` parsed from a path built by :func:`select_files_to_save`."""
    return saved_files.withColumn("job_key", F.split_part("path", F.lit("/"), F.lit(3)))


def build_download_log(
    outcomes: DataFrame,
    run_date: date,
    max_attempts: int = rules.DOWNLOAD_ATTEMPTS,
    cached_via: str = "cached",
) -> DataFrame:
    """Build one log row per job from ``OUTCOME_COLUMNS`` and ``is_cached``, which marks files stored before this run."""
    attempt = F.col("attempt")
    is_cached = F.col("is_cached")
    is_failed = F.isnull("file_name")
    is_fallback = (attempt > 0) & is_dated()
    via = (
        F.when(is_failed, "none")
        .when(is_cached, cached_via)
        .when(is_fallback, F.format_string("%s (Fallback T-%d)", "kind", attempt))
        .otherwise(F.col("kind"))
    )
    note = (
        F.when(is_failed, f"no valid file in {max_attempts} attempts")
        .when(is_cached, "a valid file was already stored")
        .when(
            is_fallback,
            F.concat(
                F.lit("newest file on offer is of "),
                F.col("target_date").cast("string"),
            ),
        )
        .when(attempt > 0, "succeeded on a retry")
        .otherwise("succeeded at once")
    )
    last_attempt = F.when(is_failed, max_attempts - 1).otherwise(null_to_zero(attempt))
    return with_attempt_url(outcomes, last_attempt, run_date, max_attempts).select(
        "job_id",
        F.col("name").alias("page_name"),
        F.col("url").alias("page_url"),
        F.when(is_failed, "N").otherwise("Y").alias("ok"),
        attempt,
        "file_name",
        F.col("path").alias("saved_path"),
        "file_url",
        via.alias("via"),
        note.alias("note"),
    )


def compute_host_reliability(
    jobs: DataFrame, responses: DataFrame, valid_downloads: DataFrame
) -> DataFrame:
    """Count first-attempt successes, successful retries, failed jobs, requests and timeouts per job host."""
    request_counts = (
        responses.select(*REQUEST_KEY, "status")
        .distinct()
        .groupBy("job_id")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("status").isNull()).alias("timeouts"),
        )
    )
    attempt = F.col("attempt")
    return (
        jobs.join(valid_downloads.select("job_id", attempt), "job_id", "left")
        .join(request_counts, "job_id", "left")
        .groupBy(urls.extract_host("url").alias("host"))
        .agg(
            F.count("*").alias("jobs"),
            F.count_if(attempt == 0).alias("first_try"),
            F.count_if(attempt > 0).alias("recovered"),
            F.count_if(attempt.isNull()).alias("failed"),
            null_to_zero(F.sum("requests")).alias("requests"),
            null_to_zero(F.sum("timeouts")).alias("timeouts"),
            (F.count(attempt) / F.count("*")).alias("success_rate"),
        )
    )


def compute_fetch_health(
    responses: DataFrame, window_duration: str = "10 minutes"
) -> DataFrame:
    """Aggregate distinct requests, failures and bytes per host and time window. ``responses`` may be a stream."""
    status = F.col("status")
    requests = responses.select(
        *REQUEST_KEY,
        urls.extract_host("url").alias("host"),
        "fetched_at",
        status,
        null_to_zero(F.length("body")).alias("body_bytes"),
    ).dropDuplicates(REQUEST_KEY)
    counts = requests.groupBy(
        "host", F.window("fetched_at", window_duration).alias("period_start")
    ).agg(
        F.count("*").alias("requests"),
        F.count_if(status.isNull()).alias("timeouts"),
        F.count_if(status.between(400, 599)).alias("http_errors"),
        F.count_if(status == 429).alias("throttled"),
        F.sum("body_bytes").alias("body_bytes"),
    )
    return counts.withColumn("period_start", F.col("period_start.start"))
