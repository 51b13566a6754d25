"""Find funds with near-duplicate holdings using an exact similarity join that avoids an all-pairs comparison.

This is a prefix-filtered set join (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near
Duplicate Detection", 2008). With each set sorted by ascending ticker frequency, two sets can reach a
Jaccard threshold only if their prefixes share a ticker. Widely held tickers sort last and so generate
no candidate pairs. Funds with identical sets are first deduplicated to one representative (the ``model``
column), so a large group of duplicates costs no more than a single fund.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwatch.functions.numbers import null_to_zero
from basketwatch.operators.graphs import connected_components
from basketwatch.operators.skew import (
    every_block,
    join_many_to_many,
    join_lookup,
    salt_bucket,
    rank_within_groups,
)
from basketwatch.session import materialize


class Overlaps(NamedTuple):
    """``funds`` with their representative (``model``), ``size`` and ``copies``, and ``links`` between representatives."""

    funds: DataFrame
    links: DataFrame


def find_overlaps(lots: DataFrame, min_jaccard: float) -> Overlaps:
    """Group one run date's funds by ticker set and link sets with a Jaccard similarity of at least ``min_jaccard``."""
    if not 0 < min_jaccard <= 1:
        raise ValueError("min_jaccard must be above 0 and at most 1")
    fund_tickers = materialize(lots.select("etf_ticker", "holding_ticker").distinct())
    funds = materialize(_group_equal_sets(fund_tickers))
    representatives = funds.filter(F.col("etf_ticker") == F.col("model")).select(
        "etf_ticker"
    )
    tickers = join_lookup(
        fund_tickers, representatives, ["etf_ticker"], "left_semi"
    ).withColumnRenamed("etf_ticker", "model")
    holder_counts = tickers.groupBy("holding_ticker").agg(F.count("*").alias("holders"))
    ranked_tickers = rank_within_groups(
        join_lookup(tickers, holder_counts, ["holding_ticker"]),
        ["model"],
        ["holders", "holding_ticker"],
    )
    threshold = Fraction(str(min_jaccard)).limit_denominator(1_000_000)
    shared_counts = _count_shared_tickers(
        _generate_candidate_pairs(ranked_tickers, threshold), fund_tickers
    )
    return Overlaps(
        funds,
        shared_counts.filter(
            _meets_jaccard_threshold(threshold, F.col("shared_count"))
        ),
    )


def get_similar_pairs(overlaps: Overlaps) -> DataFrame:
    """Return all similar fund pairs (``fund_a < fund_b``) with their sizes, shared ticker count and ``jaccard``."""
    funds, edges = overlaps
    self_edges = funds.filter(
        (F.col("etf_ticker") == F.col("model")) & (F.col("copies") > 1)
    ).select(
        *(F.col("model").alias(name) for name in ("model_a", "model_b")),
        *(F.col("size").alias(name) for name in ("size_a", "size_b", "shared_count")),
    )
    group_sizes = funds.select(F.col("model").alias("model_b"), "copies").distinct()
    funds_a = funds.select(
        F.col("model").alias("model_a"), F.col("etf_ticker").alias("fund_a")
    )
    funds_b = funds.select(
        F.col("model").alias("model_b"),
        F.col("etf_ticker").alias("fund_b"),
        salt_bucket("etf_ticker", "copies"),
    )
    is_ordered = F.col("fund_a") < F.col("fund_b")
    pairs = (
        edges.unionByName(self_edges)
        .join(group_sizes, "model_b")
        .join(funds_a, "model_a")
        .select("*", every_block("copies"))
        .join(funds_b, ["model_b", "block"])
        .filter(is_ordered | (F.col("model_a") != F.col("model_b")))
    )
    size_a = F.col("size_a")
    size_b = F.col("size_b")
    shared_count = F.col("shared_count")
    return pairs.select(
        F.least("fund_a", "fund_b").alias("fund_a"),
        F.greatest("fund_a", "fund_b").alias("fund_b"),
        F.when(is_ordered, size_a).otherwise(size_b).alias("size_a"),
        F.when(is_ordered, size_b).otherwise(size_a).alias("size_b"),
        shared_count,
        (shared_count / (size_a + size_b - shared_count)).alias("jaccard"),
    )


def assign_families(overlaps: Overlaps) -> DataFrame:
    """Assign each fund to a family, its connected component in the similarity graph.

    Links are counted per representative, so pairs of identical funds are never enumerated.
    """
    funds = overlaps.funds
    edges = materialize(overlaps.links)
    symmetric_edges = edges.select(
        F.stack(F.lit(2), "model_a", "model_b", "model_b", "model_a").alias(
            "model", "neighbour"
        )
    )
    representatives = funds.filter(F.col("etf_ticker") == F.col("model")).select(
        "model", "copies"
    )
    neighbour_counts = (
        symmetric_edges.join(
            representatives.withColumnRenamed("model", "neighbour"), "neighbour"
        )
        .groupBy("model")
        .agg(F.sum("copies").alias("linked_funds"))
    )
    components = connected_components(
        edges.select("model_a", "model_b")
    ).withColumnRenamed("node", "model")
    assignments = (
        representatives.join(neighbour_counts, "model", "left")
        .join(components, "model", "left")
        .withColumns(
            {
                "family_id": F.coalesce("component", "model"),
                "link_count": F.col("copies") - 1 + null_to_zero("linked_funds"),
            }
        )
    )
    with_family_size = join_lookup(
        assignments,
        assignments.groupBy("family_id").agg(F.sum("copies").alias("family_size")),
        ["family_id"],
    )
    return join_lookup(
        funds.select("etf_ticker", "model"), with_family_size, ["model"]
    ).select("etf_ticker", "family_id", "family_size", "link_count")


def _group_equal_sets(fund_tickers: DataFrame) -> DataFrame:
    """Group funds with identical ticker sets, matching on set size and an order-independent 128-bit hash."""
    fingerprint_columns = ["size", "digest_0", "digest_1"]
    fingerprints = fund_tickers.groupBy("etf_ticker").agg(
        F.count("*").alias("size"),
        *(
            F.bit_xor(F.xxhash64(F.lit(seed), "holding_ticker")).alias(f"digest_{seed}")
            for seed in (0, 1)
        ),
    )
    groups = fingerprints.groupBy(*fingerprint_columns).agg(
        F.min("etf_ticker").alias("model"), F.count("*").alias("copies")
    )
    return join_lookup(fingerprints, groups, fingerprint_columns).select(
        "etf_ticker", "model", "size", "copies"
    )


def _generate_candidate_pairs(
    ranked_tickers: DataFrame, threshold: Fraction
) -> DataFrame:
    """Generate pairs of sets that pass the prefix and positional filters, with ``b`` at least as large as ``a``."""
    size = F.col("group_size")
    remaining = size - F.col("rank") + 1

    def select_prefix(
        side: str, min_overlap_ratio: Fraction, salt: Column
    ) -> DataFrame:
        return ranked_tickers.filter(
            remaining * min_overlap_ratio.denominator
            >= size * min_overlap_ratio.numerator
        ).select(
            "holding_ticker",
            salt,
            F.col("model").alias(f"model_{side}"),
            size.alias(f"size_{side}"),
            remaining.alias(f"remaining_{side}"),
        )

    prefixes_a = select_prefix(
        "a", 2 * threshold / (1 + threshold), salt_bucket("model", "holders")
    )
    prefixes_b = select_prefix("b", threshold, every_block("holders"))
    size_a, size_b = F.col("size_a"), F.col("size_b")
    return (
        prefixes_a.join(prefixes_b, ["holding_ticker", "block"])
        .filter(
            (size_a < size_b)
            | ((size_a == size_b) & (F.col("model_a") < F.col("model_b")))
        )
        .filter(
            _meets_jaccard_threshold(threshold, F.least("remaining_a", "remaining_b"))
        )
        .select("model_a", "model_b", size_a, size_b)
        .distinct()
    )


def _count_shared_tickers(candidates: DataFrame, fund_tickers: DataFrame) -> DataFrame:
    """Count each pair's shared tickers by semi-joining the smaller set to the larger, so no set must fit in one array."""
    smaller_sets = fund_tickers.withColumnRenamed("etf_ticker", "model_a")
    return (
        join_many_to_many(materialize(candidates), smaller_sets, ["model_a"], "model_b")
        .join(
            fund_tickers.withColumnRenamed("etf_ticker", "model_b"),
            ["model_b", "holding_ticker"],
            "left_semi",
        )
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared_count"))
    )


def _meets_jaccard_threshold(threshold: Fraction, shared_count: Column) -> Column:
    """Check the Jaccard threshold using integer arithmetic, so a pair exactly at the threshold is kept."""
    return (
        shared_count * threshold.denominator
        >= (F.col("size_a") + F.col("size_b") - shared_count) * threshold.numerator
    )
