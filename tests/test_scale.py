"""Scalability tests: skewed keys are split across tasks, and scans read only the data they need."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketwatch.operators import peers, skew
from basketwatch.plans import networks
from basketwatch.plans.inputs import LatestRunInputs
from basketwatch.session import new_scratch_path, get_shared_folder
from basketwatch.sources.tables import read_table
from tests.support import may, settings, collect_sorted_tuples

NO_BROADCAST_OR_COALESCING = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with duplicate values in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1001)
    with settings(spark, NO_BROADCAST_OR_COALESCING):
        yield spark.range(0, 90_000, 1, 8).select(
            "id", key.alias("key"), (F.xxhash64("id") % 5000).alias("value")
        )


def capture_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def max_partition_fraction(df):
    partition_sizes = [
        row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_aqe_splits_skewed_partition_in_lookup_join(spark, skewed, capsys):
    small_thresholds = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, small_thresholds):
        joined_df = skew.join_lookup(skewed, skewed.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 90_000
        assert "skew=true" in capture_plan(joined_df, capsys)


def test_distributed_rank_matches_window_row_number(skewed):
    order_by = [F.desc("value"), "id"]
    window = Window.partitionBy("key")
    expected_df = skewed.select(
        "id", F.row_number().over(window.orderBy(*order_by)), F.count("*").over(window)
    )
    assert collect_sorted_tuples(
        skew.rank_within_groups(skewed, ["key"], order_by), "id", "rank", "group_size"
    ) == collect_sorted_tuples(expected_df)


def test_single_group_is_ranked_across_multiple_partitions(skewed):
    assert (
        max_partition_fraction(
            skew.rank_within_groups(skewed.filter("key = 0"), ["key"], ["id"])
        )
        < 0.6
    )


def test_distributed_medians_are_exact(skewed):
    expected_df = skewed.groupBy("key").agg(F.median("value"))
    assert collect_sorted_tuples(
        skew.compute_group_medians(skewed, ["key"], "value", "median")
    ) == collect_sorted_tuples(expected_df)


def test_many_to_many_join_is_salted_and_matches_plain_join(skewed):
    left_df = skewed.filter("key = 0 OR id = 1").select("key", "id")
    right_df = skewed.filter("id < 9").select("key", F.col("id").alias("other"))
    joined_df = skew.join_many_to_many(left_df, right_df, ["key"], "id")
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        left_df.join(right_df, "key")
    )
    assert max_partition_fraction(joined_df) < 0.3


def test_top_n_applies_partial_limit_before_shuffle(skewed, capsys):
    assert "row_number(), 3, Partial" in capture_plan(
        skew.top_n_per_group(skewed, ["key"], ["id"], 3), capsys
    )


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "anything")


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_widely_held_fund_is_salted_and_fully_resolved(spark, tables, monkeypatch):
    salt_calls = []
    monkeypatch.setattr(
        skew,
        "every_block",
        lambda size, original=skew.every_block: salt_calls.append(size)
        or original(size),
    )
    holders = [
        (may(4), f"F{i}", "HUB", 1, 1) for i in range(3 * skew.ROWS_PER_SALT_BUCKET)
    ]
    hub_holdings = [
        (may(4), "HUB", "INNER", 1, 1),
        (may(4), "HUB", "A", 1, 3),
        (may(4), "INNER", "B", 1, 1),
    ]
    path = tables.add_holdings(holders + hub_holdings)
    grouped_weights = (
        networks.fund_look_through(spark, path)
        .filter("etf_ticker LIKE 'F%'")
        .groupBy("holding_ticker", "weight")
    )
    assert (
        collect_sorted_tuples(grouped_weights.count())
        == [("A", 0.75, len(holders)), ("B", 0.25, len(holders))]
        and salt_calls
    )
    salt_calls.clear()
    assert (
        networks.fund_nesting(spark, path).filter("depth = 2").count() == len(holders)
        and salt_calls
    )


def test_latest_date_lookup_does_not_read_older_partitions(spark, tables, output):
    holdings_df = read_table(
        spark,
        tables.add_holdings([(may(day), "F", "A", 1) for day in (4, 5)]),
        "fund_holdings",
    )
    holdings_df.write.partitionBy("run_date").parquet(f"{output}/fund_holdings.parquet")
    # Intentionally corrupt: reading this file would fail the test.
    Path(output, "fund_holdings.parquet/run_date=2026-05-04/part-x.parquet").write_text(
        "not Parquet"
    )
    assert LatestRunInputs(spark, output).date == may(5)


def count_generated_rows(df):
    """Execute ``df`` and return the largest output row count of any Generate node in its physical plan."""

    def iter_row_counts(node):
        if node.nodeName() == "Generate":
            yield node.metrics().apply("numOutputRows").value()
        for i in range(node.children().size()):
            yield from iter_row_counts(node.children().apply(i))

    df.collect()
    return max(iter_row_counts(df._jdf.queryExecution().executedPlan()))


def test_candidate_count_does_not_grow_with_fund_size(spark):
    holdings = [("BIG", f"T{i:03}") for i in range(300)] + [
        ("PEER", "T000"),
        ("PEER", "NEW"),
        ("LONE", "OWN"),
    ]
    holdings_df = spark.createDataFrame(
        holdings, "etf_ticker string, holding_ticker string"
    )
    groups_df = spark.createDataFrame(
        [("BIG", "a"), ("PEER", "a"), ("LONE", "b")], "etf_ticker string, group string"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        suggestions_df = peers.suggest_positions(holdings_df, groups_df, 2)
        assert count_generated_rows(suggestions_df) <= 2 * 2 * 3
        assert collect_sorted_tuples(
            suggestions_df.filter("method = 'peers'").drop("method")
        ) == [
            *(("BIG", 1, "NEW"), ("BIG", 2, "OWN")),
            *(("LONE", 1, "T000"), ("LONE", 2, "NEW")),
            *(("PEER", 1, "T001"), ("PEER", 2, "T002")),
        ]
