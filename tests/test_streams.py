"""Test that streaming results are independent of input order, batch boundaries and restarts."""

import os
import random
from urllib.parse import urlsplit

import pytest
from pyspark.errors import StreamingQueryException

from basketwatch.session import get_shared_folder
from basketwatch.streaming import feeds, holdings, runner
from tests.comparing import assert_rows_equal
from tests.support import ALIASES, Stop, may, read_table_rows, collect_sorted_tuples

STREAMS = {
    holdings.stream_file_cleaning: "raw_files",
    holdings.stream_ledger_rollup: "fund_holdings",
    holdings.stream_position_changes: "fund_holdings",
    feeds.stream_latest_quotes: "quote_payloads",
    feeds.stream_fetch_health: "fetch_responses",
}


def catch_up_and_stop_after_writing(stream, warehouse, name, store_batch):
    """Simulate a worst-case failure: a batch is written but not yet committed to the checkpoint."""

    def store_and_fail(batch_df, batch_id):
        store_batch(batch_df, batch_id)
        if batch_id == 1:
            raise Stop

    runner.catch_up(stream, warehouse, name, store_and_fail)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_result_is_unchanged_by_shuffled_batches_and_restart(
    spark, awkward, tables, output, monkeypatch, job
):
    expected = [row.values() for row in job(spark, awkward).toArrow().to_pylist()]
    for table_name in ("header_aliases", "daily_quotes"):
        tables.add(table_name, read_table_rows(awkward, table_name))
    rows = read_table_rows(awkward, STREAMS[job])
    random.Random(2).shuffle(rows)
    for batch_index in range(3):
        tables.add(STREAMS[job], rows[batch_index::3])

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        patch.setattr(f"{job.__module__}.catch_up", catch_up_and_stop_after_writing)
        job(spark, tables.path, output, files_per_batch=1)
    assert_rows_equal(job(spark, tables.path, output, files_per_batch=1), expected)


def test_late_older_file_does_not_repopulate_emptied_fund(spark, tables, output):
    tables.add("header_aliases", ALIASES.items())
    tables.add_files(
        may(8),
        {"AAA.csv": "Ticker,Shares\nTotal,0\n", "BBB.csv": "Ticker,Shares\nKEPT,1\n"},
    )
    holdings.stream_file_cleaning(spark, tables.path, output)
    tables.add_files(may(7), {"AAA.csv": "Ticker,Shares\nOLD,1\n"})
    tables.add_files(may(11), {"BBB.csv": "unavailable"})
    assert collect_sorted_tuples(
        holdings.stream_file_cleaning(spark, tables.path, output), "holding_ticker"
    ) == [("KEPT",)]
    quarantined_df = spark.read.parquet(f"{output}/live/unusable_files")
    assert collect_sorted_tuples(quarantined_df, "etf_ticker", "problem") == [
        ("BBB", "read_failed")
    ]


def test_late_file_retracts_superseded_trade(spark, tables, output):
    path = tables.add_holdings([(may(4), "AAA", "ALFA", 1), (may(6), "AAA", "ALFA", 5)])
    assert collect_sorted_tuples(
        holdings.stream_position_changes(spark, path, output), "delta_shares"
    ) == [(4,)]
    tables.add_holdings([(may(5), "AAA", "ALFA", 5)])
    assert holdings.stream_position_changes(spark, path, output).isEmpty()


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_batch_cleans_up_temporary_data(spark, awkward, output, job):
    initial_entries = set(os.listdir(urlsplit(get_shared_folder(spark)).path))
    job(spark, awkward, output)
    assert set(os.listdir(urlsplit(get_shared_folder(spark)).path)) <= initial_entries
