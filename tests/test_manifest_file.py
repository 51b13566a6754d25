"""Tests for reading the text manifest regardless of file name or file system."""

import pytest

from basketwatch.plans.downloads import manifest_jobs
from basketwatch.sources.folders import read_manifest_file
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize(
    "name", ["urls.txt", "_urls.txt", ".urls", "urls [new] 100%.txt"]
)
def test_reads_all_lines_with_line_numbers(spark, tmp_path, name):
    (tmp_path / name).write_text(
        "https://a.example/x AAA\n# resting\nhttps://b.example/y"
    )
    expected = [
        (1, "https://a.example/x AAA"),
        (2, "# resting"),
        (3, "https://b.example/y"),
    ]
    assert (
        collect_sorted_tuples(read_manifest_file(spark, str(tmp_path / name)))
        == expected
    )


def test_mounted_and_local_manifests_produce_same_jobs(spark, tmp_path, mounted):
    # Synthetic manifest with CRLF, CR and LF line endings and an invalid UTF-8 byte.
    (tmp_path / "urls.txt").write_bytes(
        b"\xef\xbb\xbfhttps://a.example/x A\xffA\r\n\r# resting\rhttps://b.example/y\n"
    )
    local_jobs, mounted_jobs = (
        collect_sorted_tuples(manifest_jobs(spark, "", manifest=f"{root}/urls.txt"))
        for root in (tmp_path, mounted)
    )
    assert local_jobs == mounted_jobs and [
        (job[0], job[-1]) for job in mounted_jobs
    ] == [(1, "AA"), (4, "y")]


def test_rejects_compressed_manifest(spark, tmp_path):
    (tmp_path / "urls.txt.gz").write_bytes(b"packed")
    with pytest.raises(ValueError, match="plain text"):
        read_manifest_file(spark, str(tmp_path / "urls.txt.gz"))


def test_missing_manifest_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="urls.txt"):
        read_manifest_file(spark, str(tmp_path / "urls.txt"))
