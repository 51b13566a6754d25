"""Fund overlap and ownership graph analyses for the latest run date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwatch.operators import ownership, similarity
from basketwatch.operators.snapshots import get_valued_positions
from basketwatch.plans.inputs import LatestRunInputs
from basketwatch.sources.tables import FolderPaths


def fund_overlap_pairs(
    spark: SparkSession, tables: FolderPaths, min_jaccard: float = 0.7
) -> DataFrame:
    """Find all fund pairs whose holdings have a Jaccard similarity of at least ``min_jaccard``."""
    return similarity.get_similar_pairs(
        similarity.find_overlaps(LatestRunInputs(spark, tables).lots, min_jaccard)
    )


def approx_similar_funds(
    spark: SparkSession, tables: FolderPaths, min_jaccard: float = 0.5
) -> DataFrame:
    """Find similar fund pairs, by default those with a Jaccard similarity of at least 0.5.

    A few false negatives would be acceptable, but the result is exact. MinHash LSH buckets would be skewed by
    tickers that nearly every fund holds, which the exact join avoids by matching on rare tickers.
    """
    return fund_overlap_pairs(spark, tables, min_jaccard).select(
        "fund_a", "fund_b", F.col("jaccard").alias("similarity_estimate")
    )


def fund_families(
    spark: SparkSession, tables: FolderPaths, min_jaccard: float = 0.7
) -> DataFrame:
    """Group near-duplicate funds into families, so funds that track the same index are counted once."""
    return similarity.assign_families(
        similarity.find_overlaps(LatestRunInputs(spark, tables).lots, min_jaccard)
    )


def fund_nesting(spark: SparkSession, tables: FolderPaths) -> DataFrame:
    """List the funds that each fund holds directly or transitively, to detect double counting and cycles."""
    return ownership.find_nested_funds(LatestRunInputs(spark, tables).lots)


def fund_look_through(
    spark: SparkSession, tables: FolderPaths, levels: int = 10
) -> DataFrame:
    """Compute look-through weights by expanding nested funds into their underlying securities."""
    return ownership.compute_look_through_weights(
        get_valued_positions(LatestRunInputs(spark, tables).lots), levels
    )


def ownership_centrality(
    spark: SparkSession, tables: FolderPaths, iterations: int = 20
) -> DataFrame:
    """Rank securities and funds by PageRank centrality in the ownership graph."""
    return ownership.compute_pagerank(
        get_valued_positions(LatestRunInputs(spark, tables).lots), iterations
    )
