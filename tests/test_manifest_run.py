"""End-to-end tests for manifest-driven runs, their reports and the download cache, using synthetic responses."""

import pytest

from basketwatch.plans import downloads
from basketwatch.sources.warehouse import Warehouse
from tests.support import (
    InputTables,
    may_timestamp,
    may,
    read_report_rows,
    collect_sorted_tuples,
)


def holdings(shares, header="Ticker,Weight,Shares"):
    return f"As of 2026-05-07\n{header}\nALFA,1,{shares}\nNANO,1,1\n{'Total,1,1' * 30}\n".encode()


def make_response(job_id, body, name="h.csv"):
    content_disposition = f"attachment; filename={name}"
    return (
        job_id,
        0,
        0,
        "direct-link",
        "u",
        "https://a.example/h.csv",
        200,
        "text/csv",
        content_disposition,
        body,
        may_timestamp(8),
    )


def write_manifest(tmp_path, *labels):
    path = tmp_path / "manifest.txt"
    path.write_text(
        "\n".join(
            label if label[0] == "#" else f"https://a.example/{label} {label}"
            for label in labels
        )
    )
    return str(path)


def test_preserves_stored_files_after_manifest_line_insert_and_failed_overwrite(
    spark, tmp_path, output
):
    def run_downloads(responses, *labels, **options):
        input_path = InputTables(tmp_path / f"run{len(list(tmp_path.iterdir()))}").add(
            "fetch_responses", responses
        )
        downloads.resolve_downloads(
            spark,
            input_path,
            output,
            may(8),
            manifest=write_manifest(tmp_path, *labels),
            **options,
        )
        return [
            (row["via"], row["saved_path"])
            for row in read_report_rows(output, "download_log/run_date=2026-05-08")
        ]

    ((_, saved_path),) = run_downloads([make_response(1, holdings(1))], "AAA")
    assert run_downloads([], "# a new line", "AAA") == [("cached", saved_path)]
    assert run_downloads([make_response(1, b"short")], "AAA", overwrite=True) == [
        ("none", "")
    ]
    assert collect_sorted_tuples(
        Warehouse(spark, output).downloads.read(), "path", "content"
    ) == [(saved_path, holdings(1))]


def test_cache_refresh_downloads_only_missing_or_invalid_files(
    spark, tables, tmp_path, output
):
    def refresh_cache(*labels, **options):
        manifest_path = write_manifest(tmp_path, *labels)
        outcomes_df = downloads.refresh_download_cache(
            spark, tables.path, output, may(8), manifest=manifest_path, **options
        )
        return collect_sorted_tuples(
            outcomes_df, "name", "job_count", "outcome", "file_name"
        )

    def read_saved_files():
        return dict(
            collect_sorted_tuples(
                Warehouse(spark, output).saved_files.read(), "file_name", "content"
            )
        )

    tables.add_files(may(6), {"OLD.csv": holdings(1)})
    tables.add_files(
        may(7), {"a/A.v2.csv": "short", "b/A.v2.csv": holdings(1), "B.csv": "short"}
    )
    tables.add(
        "fetch_responses",
        [make_response(job_id, holdings(job_id)) for job_id in (1, 3, 4)],
    )
    failed_row = ("OLD", 1, "failed", None)
    assert refresh_cache("A", "B", "B", "B", "OLD") == [
        ("A", 1, "cached", "A.v2.csv"),
        ("B", 3, "downloaded", "B.csv"),
        failed_row,
    ]
    assert read_saved_files() == {"A.v2.csv": holdings(1), "B.csv": holdings(3)}
    assert refresh_cache("B", "A") == [
        ("A", 1, "cached", "A.v2.csv"),
        ("B", 1, "cached", "B.csv"),
    ]
    log_rows = read_report_rows(output, "download_log/run_date=2026-05-08")
    assert [(row["via"], row["saved_path"]) for row in log_rows] == [
        ("pre-cache", "B.csv"),
        ("pre-cache", "A.v2.csv"),
    ]
    assert refresh_cache("B", "A", overwrite=True) == [
        ("A", 1, "cached", "A.v2.csv"),
        ("B", 1, "downloaded", "B.csv"),
    ]
    assert read_saved_files() == {"A.v2.csv": holdings(1), "B.csv": holdings(1)}


@pytest.mark.parametrize(
    "job",
    "url_routes attempt_plan pending_jobs payload_file_names host_reliability".split(),
)
def test_planning_jobs_accept_manifest_file(spark, tables, tmp_path, job):
    tables.add("raw_files", [])
    tables.add("fetch_responses", [make_response(2, holdings(1))])
    rows_from_file = collect_sorted_tuples(
        getattr(downloads, job)(
            spark, tables.path, manifest=write_manifest(tmp_path, "# note", "AAA")
        )
    )
    tables.add("manifest_lines", [(2, "https://a.example/AAA AAA")])
    assert rows_from_file and rows_from_file == collect_sorted_tuples(
        getattr(downloads, job)(spark, tables.path)
    )
