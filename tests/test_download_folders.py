"""Tests for listing and reading download folders with Spark, using the session's Hadoop file systems."""

import os
import re

import pytest
from pyspark.sql import functions as F

from basketwatch.plans import ingest
from basketwatch.sources import folders
from basketwatch.sources.filesystem import Folder
from basketwatch.sources.folders import read_download_folder
from tests.support import (
    corrupt_checksum,
    may,
    get_physical_plan,
    settings,
    collect_sorted_tuples,
    write_files,
)

FILES = {
    "2026-05-07/AAA.csv": "plain",
    "2026-05-07/_AAA.csv": "hidden",
    "2026-05-07/_a=b BBB.csv": "not hidden",
    "2026-05-07/.deep/_deeper/CCC 主题 [1]+{2}%.csv": "odd name",
    "2026-05-08/.deep/.DDD [1] é.csv": "hidden twice",
    "2026-05-08/EEE.csv": "",
    "2026-05-08/_FFF.csv": "",
    "run_date=2026-05-09/2020-01-01/GGG.csv": "dated twice",
}
METADATA_FILES = {
    "2026-05-07/_SUCCESS": "",
    "2026-05-07/_temporary/0/_HHH.csv": "unfinished",
}


def test_reads_each_file_once_through_hadoop_mount(spark, tmp_path, mounted):
    write_files(tmp_path / "in [box]", FILES | METADATA_FILES)
    files_df = read_download_folder(spark, f"{mounted}/in [box]")
    assert collect_sorted_tuples(
        files_df, "path", "run_date", "content", "size_bytes"
    ) == [
        (
            f"{mounted}/in [box]/{name}",
            may(int(name.split("/")[0][-2:])),
            text.encode(),
            len(text),
        )
        for name, text in sorted(FILES.items())
    ]
    assert "FileScan binaryFile" in get_physical_plan(files_df) and not re.search(
        "Python|MapInArrow", get_physical_plan(files_df)
    )


def test_inventory_does_not_read_file_contents(spark, tmp_path):
    folder = write_files(tmp_path, FILES)
    for name in FILES:
        corrupt_checksum(tmp_path / name)
    sizes = collect_sorted_tuples(
        ingest.raw_file_inventory(spark, "", downloads=folder), "size_bytes"
    )
    assert sizes == sorted((len(text),) for text in FILES.values())
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_download_folder(spark, folder).collect()


def test_run_date_filter_prunes_files_from_other_runs(spark, tmp_path):
    folder = write_files(
        tmp_path, {"2026-05-07/AAA.csv": "old", "2026-05-08/AAA.csv": "new"}
    )
    corrupt_checksum(tmp_path / "2026-05-07/AAA.csv")
    assert collect_sorted_tuples(
        read_download_folder(spark, folder).filter(F.col("run_date") == may(8)),
        "content",
    ) == [(b"new",)]


@pytest.mark.parametrize(("beside", "searches"), [({}, 0), ({"_SUCCESS": ""}, 1)])
def test_skips_recursive_glob_without_hidden_data_files(
    spark, tmp_path, mounted, monkeypatch, beside, searches
):
    patterns, original_matches = [], Folder._matches
    monkeypatch.setattr(
        Folder,
        "_matches",
        lambda self, pattern: patterns.append(pattern)
        or original_matches(self, pattern),
    )
    write_files(
        tmp_path,
        {f"2026-05-0{day}/issuer/AAA.csv": "plain" for day in (6, 7, 8)} | beside,
    )
    assert read_download_folder(spark, mounted).count() == 3
    assert len(patterns) == searches


def test_metadata_files_do_not_mask_nested_hidden_file(spark, tmp_path):
    data_files = {
        "_metadata": "a",
        "_a=b.csv": "b",
        "one/AAA.csv": "c",
        "one/two/three/_BBB.csv": "d",
    }
    folder = write_files(
        tmp_path,
        data_files | {"_SUCCESS": "", "one/_SUCCESS": "", "_temporary/_SUCCESS": ""},
    )
    assert collect_sorted_tuples(read_download_folder(spark, folder), "content") == [
        (text.encode(),) for text in data_files.values()
    ]


@pytest.mark.parametrize(
    "name",
    ["_BBB.csv", ".BBB.csv", "_metadata.csv", "_common_metadata", "_metadata/BBB.csv"],
)
def test_detects_single_hidden_file(spark, tmp_path, name):
    folder = write_files(tmp_path, {"AAA.csv": "plain", name: "hidden"})
    assert collect_sorted_tuples(read_download_folder(spark, folder), "content") == [
        (b"hidden",),
        (b"plain",),
    ]


def test_preserves_modification_times_of_many_empty_files(spark, tmp_path, mounted):
    files = {f"F{i:03}.csv": "filled" if i % 3 else "" for i in range(150)}
    write_files(tmp_path, files)
    for i, name in enumerate(files):
        os.utime(tmp_path / name, (0, 1000 + i))
    mtimes_df = read_download_folder(spark, mounted).select(
        "path", F.unix_seconds("saved_at")
    )
    assert collect_sorted_tuples(mtimes_df) == [
        (f"{mounted}/{name}", 1000 + i) for i, name in enumerate(files)
    ]


def test_empty_folder_returns_empty_dataframe(spark, tmp_path):
    assert read_download_folder(spark, str(tmp_path)).isEmpty()


def test_packs_small_files_into_partitions_without_changing_session_config(
    spark, tmp_path
):
    cores = spark.sparkContext.defaultParallelism
    folder = write_files(tmp_path, {f"F{i}.csv": "filled" for i in range(40 * cores)})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        original_conf = spark.conf.getAll
        files_df = read_download_folder(spark, folder)
        assert files_df.sparkSession is spark and spark.conf.getAll == original_conf
        assert (
            files_df.rdd.getNumPartitions() <= 6 * cores
            and files_df.count() == 40 * cores
        )


def test_small_files_session_inherits_mount_from_session_config(spark, tmp_path):
    write_files(tmp_path, {"AAA.csv": "plain"})
    with settings(
        spark, {"fs.viewfs.mounttable.own-settings.link./data": tmp_path.as_uri()}
    ):
        reader = folders._build_small_files_session(spark).read.format("binaryFile")
        assert collect_sorted_tuples(
            reader.load("viewfs://own-settings/data"), "content"
        ) == [(b"plain",)]
