"""Tests for partitioned tables: partition overwrites, upserts, and recovery from a crash mid-write."""

from pathlib import Path

import pytest
from basketwatch.schemas import POSITION_VERSIONS_SCHEMA
from basketwatch.sources.store import BUCKETS_SETTING, PartitionedTable
from basketwatch.sources.warehouse import Warehouse
from basketwatch.streaming.feeds import stream_latest_quotes
from tests.support import Stop, may_timestamp, may, settings, collect_sorted_tuples

SCHEMA = "day date, key string, value int"
KEYS = ["day", "key"]


def list_data_files(directory):
    return sorted(Path(directory).rglob("*.parquet"))


@pytest.fixture
def table(spark, output):
    partitioned_table = Warehouse(spark, output).table("table", SCHEMA, by_date="day")
    partitioned_table.upsert(
        spark.createDataFrame(
            [(may(6), "A", 0), (may(7), "A", 1), (may(7), "B", 2)], SCHEMA
        ),
        KEYS,
    )
    return partitioned_table


def test_upsert_replaces_matching_keys_without_rewriting_other_partitions(spark, table):
    files_before = list_data_files(f"{table.folder.path}/day=2026-05-06")
    for _ in range(2):
        table.upsert(
            spark.createDataFrame([(may(7), "A", None), (may(7), "C", 3)], SCHEMA), KEYS
        )
        assert collect_sorted_tuples(table.read([may(7)]), "key", "value") == [
            ("A", None),
            ("B", 2),
            ("C", 3),
        ]
    assert list_data_files(f"{table.folder.path}/day=2026-05-06") == files_before
    assert not list_data_files(f"{table.folder.path}/_staging")


def test_crash_during_publish_loses_no_rows(spark, table, monkeypatch):
    def clear_partitions_and_crash(self, _, partitions):
        self._empty(partitions)
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(PartitionedTable, "_publish", clear_partitions_and_crash)
        table.upsert(
            spark.createDataFrame([(may(7), "A", 5), (may(8), "A", 6)], SCHEMA), KEYS
        )
    expected = [(may(6), "A", 0), (may(7), "A", 5), (may(7), "B", 2), (may(8), "A", 6)]
    assert collect_sorted_tuples(table.read()) == expected
    assert table.newest_dates(2) == [may(8), may(7)]

    table.upsert(spark.createDataFrame([(may(8), "A", 7)], SCHEMA), KEYS)
    expected[-1] = (may(8), "A", 7)
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(spark.read.parquet(table.folder.path), *KEYS, "value")
        == expected
    )


def test_failed_merge_leaves_table_unchanged(spark, table):
    rows_before = collect_sorted_tuples(table.read())
    with pytest.raises(Exception, match="made to fail"):
        table.merge(
            table.read(),
            lambda existing_df: existing_df.filter(
                "raise_error('made to fail') IS NULL"
            ),
        )
    assert collect_sorted_tuples(table.read()) == rows_before


def test_replacing_date_with_empty_dataframe_clears_partition(spark, table):
    table.replace_dates(spark.createDataFrame([], SCHEMA), [may(7)])
    assert collect_sorted_tuples(table.read()) == [(may(6), "A", 0)]
    assert table.newest_dates(2) == [may(6)]


def test_existing_table_keeps_bucket_count_when_config_changes(spark, output):
    for num_buckets, value in (("3", 1), ("5", 2)):
        with settings(spark, {BUCKETS_SETTING: num_buckets}):
            table = Warehouse(spark, output).table("table", SCHEMA, by_key="key")
            table.upsert(
                spark.createDataFrame(
                    [(None, f"K{key}", value) for key in range(40)], SCHEMA
                ),
                ["key"],
            )
    assert collect_sorted_tuples(table.read(), "value") == [(2,)] * 40
    assert len(list(Path(table.folder.path).glob("bucket=*"))) == 3


def test_replacing_date_clears_stale_buckets(spark, output):
    table = Warehouse(spark, output).table("table", SCHEMA, by_date="day", by_key="key")
    table.replace_dates(
        spark.createDataFrame(
            [(may(6 + bool(key)), f"K{key}", 1) for key in range(40)], SCHEMA
        )
    )
    table.replace_dates(spark.createDataFrame([(may(7), "K1", 2)], SCHEMA))
    assert collect_sorted_tuples(table.read()) == [(may(6), "K0", 1), (may(7), "K1", 2)]
