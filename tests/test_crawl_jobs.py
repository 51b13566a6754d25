"""Compare the manifest, page and response jobs against a row-by-row Python reference implementation."""

import re
from collections import Counter, defaultdict
from functools import cache
from urllib.parse import urlsplit
from basketwatch.plans import downloads, downloads_sql
from tests.by_hand.crawl import Link, Page, Response, suffix, validate_content
from tests.comparing import assert_rows_equal, run_sql
from tests.support import read_table_rows


@cache
def jobs(tables):
    return {
        job["job_id"]: job for job in run_sql(downloads_sql.JOBS, tables).to_pylist()
    }


@cache
def pages(tables):
    return [Page(row) for row in read_table_rows(tables, "fund_pages")]


@cache
def responses(tables):
    responses_by_key = {
        response.key: response
        for response in map(Response, read_table_rows(tables, "fetch_responses"))
    }
    return [responses_by_key[key] for key in sorted(responses_by_key)]


def select_successful_responses(tables):
    return {
        response.key[0]: response
        for response in reversed(responses(tables))
        if response.key[1] in range(4)
        and response.is_download
        and validate_content(response.body, response.extension) == "ok"
    }


def score_captures(tables):
    for row in sorted(
        read_table_rows(tables, "link_captures"), key=lambda row: row["seq"]
    ):
        base_score = Link(row["url"], row["link_text"], row["content_type"]).score
        threshold, bonus = (45, 80) if row["origin"] == "network" else (60, 40)
        yield row, base_score, (
            base_score + bonus * row["after_click"] if base_score >= threshold else None
        )


def test_routes(spark, any_tables):
    links_by_job = {
        job_id: Link(job["url"]) for job_id, job in jobs(any_tables).items()
    }
    expected = [
        (
            job_id,
            link.portal_page,
            link.portal_download,
            link.browser_page,
            link.file,
            link.direct,
            link.routes,
        )
        for job_id, link in links_by_job.items()
    ]
    assert_rows_equal(downloads.url_routes(spark, any_tables), expected)


def test_payload_validity(spark, any_tables):
    validation_results = [
        (row, validate_content(row["content"], suffix(row["path"])))
        for row in read_table_rows(any_tables, "raw_files")
    ]
    expected = [
        (row["path"], len(row["content"]), status == "ok", status)
        for row, status in validation_results
    ]
    assert_rows_equal(downloads.payload_validity(spark, any_tables), expected)


def test_pending_jobs(spark, any_tables):
    files = read_table_rows(any_tables, "raw_files")
    latest_run_date = max(row["run_date"] for row in files)
    cached_files = [
        (
            row["path"].split("/")[-1],
            validate_content(row["content"], suffix(row["path"])),
        )
        for row in files
        if row["run_date"] == latest_run_date
    ]
    expected = []
    for job_id, job in jobs(any_tables).items():
        statuses = {
            status
            for name, status in cached_files
            if name.startswith(job["name"] + ".")
        }
        if "ok" not in statuses:
            expected.append(
                (
                    job_id,
                    job["name"],
                    job["url"],
                    Link(job["url"]).routes,
                    "invalid_file" if statuses else "no_file",
                )
            )
    assert_rows_equal(downloads.pending_jobs(spark, any_tables), expected)


def test_response_classes(spark, any_tables):
    expected = [
        (*response.key, response.is_download, response.reason)
        for response in responses(any_tables)
    ]
    assert_rows_equal(downloads.response_classes(spark, any_tables), expected)


def test_file_names(spark, any_tables):
    job_names = {job_id: job["name"] for job_id, job in jobs(any_tables).items()}
    received_responses = [
        response
        for response in responses(any_tables)
        if response.status is not None and response.key[0] in job_names
    ]
    assert_rows_equal(
        downloads.payload_file_names(spark, any_tables),
        [
            (*response.key, job_names[response.key[0]] + response.extension)
            for response in received_responses
        ],
    )


def test_download_log(spark, any_tables):
    attempts = {
        (row["job_id"], row["attempt"]): row
        for row in run_sql(downloads_sql.ATTEMPTS, any_tables).to_pylist()
    }
    successful_responses = select_successful_responses(any_tables)

    def get_expected_outcome(job_id, name):
        if job_id not in successful_responses:
            return attempts[job_id, 3]["url"], "N", None, None, None, "none"
        response = successful_responses[job_id]
        attempt = successful_responses[job_id].key[1]
        fallback_suffix = (
            f" (Fallback T-{attempt})"
            if attempt and attempts[job_id, attempt]["target_date"]
            else ""
        )
        return (
            attempts[job_id, attempt]["url"],
            "Y",
            attempt,
            name + response.extension,
            response.url,
            response.kind + fallback_suffix,
        )

    expected = [
        (job_id, job["name"], *get_expected_outcome(job_id, job["name"]))
        for job_id, job in jobs(any_tables).items()
    ]
    assert_rows_equal(
        downloads.resolve_downloads(spark, any_tables).drop("note"), expected
    )


def test_host_reliability(spark, any_tables):
    hosts = {
        job_id: urlsplit(job["url"]).netloc.lower()
        for job_id, job in jobs(any_tables).items()
    }
    counts_by_host = defaultdict(Counter)
    successful_responses = select_successful_responses(any_tables)
    for job_id, host in hosts.items():
        counts_by_host[host].update(
            [
                "jobs",
                (
                    "failed"
                    if job_id not in successful_responses
                    else (
                        "recovered"
                        if successful_responses[job_id].key[1]
                        else "first_try"
                    )
                ),
            ]
        )
    for response in responses(any_tables):
        if response.key[0] in hosts:
            counts_by_host[hosts[response.key[0]]].update(
                requests=1, timeouts=response.status is None
            )
    metric_names = ("jobs", "first_try", "recovered", "failed", "requests", "timeouts")
    expected = [
        (
            host,
            *(counts[name] for name in metric_names),
            1 - counts["failed"] / counts["jobs"],
        )
        for host, counts in counts_by_host.items()
    ]
    assert_rows_equal(downloads.host_reliability(spark, any_tables), expected)
