"""Tests for download job options and restart behavior, using synthetic responses."""

import pytest

from basketwatch import cli
from basketwatch.plans import downloads, ingest
from basketwatch.sources.warehouse import Warehouse
from tests.support import may_timestamp, may, read_report_rows, collect_sorted_tuples

HOLDINGS_CSV = b"Ticker,Weight,Name\n" + b"ALFA,1,Alfa Corp\n" * 20
MANIFEST = [
    (1, "https://a.example/h_20240101.csv AAA"),
    (2, "# comment"),
    (3, "https://a.example/b BBB"),
    (4, "oops"),
]


def make_response(job_id, attempt, body):
    return (
        job_id,
        attempt,
        0,
        "direct-link",
        "u",
        "https://a.example/h.csv#top",
        200,
        "text/csv",
        None,
        body,
        may_timestamp(7),
    )


def test_restart_keeps_stored_files_unless_overwrite_is_set(spark, tables, output):
    def run_downloads(**options):
        downloads.resolve_downloads(
            spark, tables.path, output, run_date=may(5), **options
        )
        stored_files = collect_sorted_tuples(
            Warehouse(spark, output).downloads.read(), "file_name", "content"
        )
        return [
            row["via"]
            for row in read_report_rows(output, "download_log/run_date=2026-05-05")
        ], stored_files

    tables.add("manifest_lines", MANIFEST)
    tables.add(
        "fetch_responses",
        [
            make_response(1, 2, HOLDINGS_CSV),
            make_response(1, 1, b"short"),
            make_response(3, 0, b"short"),
        ],
    )
    assert run_downloads() == (
        ["direct-link (Fallback T-2)", "none"],
        [("AAA.csv", HOLDINGS_CSV)],
    )
    assert (
        read_report_rows(output, "download_log/run_date=2026-05-05")[0]["page_url"]
        == "https://a.example/h_20260430.csv"
    )
    assert Warehouse(spark, output).summary("resolve_downloads") == {
        "jobs": 2,
        "succeeded": 1,
        "failed": 1,
    }

    tables.add(
        "fetch_responses",
        [make_response(1, 0, HOLDINGS_CSV * 2), make_response(3, 1, HOLDINGS_CSV)],
    )
    assert run_downloads() == (
        ["cached", "direct-link"],
        [("AAA.csv", HOLDINGS_CSV), ("BBB.csv", HOLDINGS_CSV)],
    )
    assert run_downloads(overwrite=True) == (
        ["direct-link", "direct-link"],
        [("AAA.csv", HOLDINGS_CSV * 2), ("BBB.csv", HOLDINGS_CSV)],
    )

    inventory_df = ingest.raw_file_inventory(spark, [output, tables.path])
    assert collect_sorted_tuples(inventory_df, "run_date", "etf_ticker") == [
        (may(5), "AAA"),
        (may(5), "BBB"),
    ]


def test_exit_code_reports_failed_downloads(spark, tables, tmp_path, output):
    tables.add("manifest_lines", MANIFEST)
    command = [
        "resolve_downloads",
        "-i",
        tables.add("fetch_responses", [make_response(1, 0, HOLDINGS_CSV)]),
        "--output",
        output,
    ]
    with pytest.raises(SystemExit):
        cli.main(command)
    command += ["--run-date", "2026-05-05"]
    assert cli.main(command) == cli.EXIT_DOWNLOADS_FAILED
    tables.add("fetch_responses", [make_response(3, 0, HOLDINGS_CSV)])
    assert cli.main([*command, "--overwrite", "--result", str(tmp_path / "log")]) == 0
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "log")), "ok") == [
        ("Y",),
        ("Y",),
    ]


def test_job_ids_are_line_numbers_and_strict_mode_rejects_malformed_lines(
    spark, tmp_path, output
):
    manifest = tmp_path / "manifest.txt"
    manifest.write_text("\r\n".join(line for _, line in MANIFEST), encoding="utf-8-sig")
    jobs_df = downloads.manifest_jobs(
        spark, "", output, may(11), manifest=str(manifest)
    )
    assert collect_sorted_tuples(jobs_df, "job_id", "url") == [
        (1, "https://a.example/h_20260508.csv"),
        (3, "https://a.example/b"),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{output}/malformed_manifest_lines")
    ) == [(4, "oops")]
    with pytest.raises(ValueError, match=r"\[4\]"):
        downloads.manifest_jobs(spark, "", strict=True, manifest=str(manifest))


def test_routes_respect_host_and_browser_options(spark, tables):
    path = tables.add(
        "manifest_lines", [(1, "https://a.example/downloads/holdings/a.csv")]
    )

    def get_routes(**options):
        return downloads.url_routes(spark, path, **options).first().routes

    assert get_routes() == ["direct", "static", "browser"]
    assert get_routes(browser_host="A.example") == ["browser", "static", "browser"]
    assert get_routes(browser_host="a.example", browser=False) == ["static"]


def test_overwrite_queues_jobs_that_have_a_valid_file(spark, tables):
    tables.add("manifest_lines", MANIFEST)
    path = tables.add_files(
        may(7), {"AAA.v2.csv": HOLDINGS_CSV, "BBB.csv": HOLDINGS_CSV[:199]}
    )
    pending_df = downloads.pending_jobs(spark, path, overwrite=True)
    assert collect_sorted_tuples(pending_df, "name", "reason") == [
        ("AAA", "overwrite"),
        ("BBB", "invalid_file"),
    ]
