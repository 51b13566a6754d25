"""Connected components and shortest paths as iterative joins, checkpointed after every iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwatch.operators.skew import join_many_to_many, join_lookup
from basketwatch.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with its ``component``, identified by its minimum node.

    ``edges`` must have two columns. The large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) converge in few iterations even on long chains, and never add edges.
    """
    src_col, dst_col = edges.columns
    edges = materialize(_orient_edges(edges, src_col, dst_col).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    members = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return members.unionByName(
        members.withColumn("node", F.col("component")).distinct()
    )


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    oriented = edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    return oriented.filter(F.col("high") != F.col("low"))


def _get_min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    return (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", key_col)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined = join_lookup(edges, _get_min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_lookup(edges, _get_min_neighbours(edges, "high"), ["high"])
    endpoints = joined.select(F.explode(F.array("high", "low")).alias("node"), "lowest")
    return _orient_edges(endpoints, "node", "lowest").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edge."""
    endpoints = edges.select(
        F.stack(F.lit(2), "high", F.lit(True), "low", F.lit(False)).alias(
            "node", "points_down"
        )
    )
    nodes = endpoints.groupBy("node").agg(
        (F.max("points_down") & (F.count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return every ``source`` and ``target`` connected by one or more directed ``edges``, with the minimum ``depth``.

    Uses path doubling: once all shortest paths up to length N are known, any longer one up to 2N is a path
    of exactly length N followed by a known path, so the depth covered doubles with each iteration.
    """
    paths = materialize(
        edges.toDF("source", "target").distinct().withColumn("depth", F.lit(1))
    )
    covered_depth = 1
    while not (frontier := paths.filter(F.col("depth") == covered_depth)).isEmpty():
        prefixes = frontier.select("source", F.col("target").alias("via"))
        joined = join_many_to_many(
            prefixes, paths.withColumnRenamed("source", "via"), ["via"], "source"
        )
        extended = joined.select(
            "source", "target", (F.col("depth") + covered_depth).alias("depth")
        )
        paths = materialize(
            paths.unionByName(extended)
            .groupBy("source", "target")
            .agg(F.min("depth").alias("depth"))
        )
        covered_depth *= 2
    return paths
