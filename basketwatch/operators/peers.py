"""Peer groups of funds: by style, and by the securities that they share."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwatch.functions.numbers import null_to_zero, round_half_even
from basketwatch.operators.skew import join_lookup, rank_within_groups, top_n_per_group
from basketwatch.operators.trading import POSITION_KEY
from basketwatch.session import materialize, materialize_columnar

_CONSTANT_FEATURE_THRESHOLD = 1e-12

# Weights are whole billionths, so that their sums, and the ties between them, do not depend on the order of rows.
_FIXED_POINT_SCALE = 10**9


def cluster_funds_by_style(
    positions: DataFrame, clusters: int = 6, partitions: int = 16, seed: int = 7
) -> DataFrame:
    """Group funds with k-means by their standardised breadth, size and concentration.

    The same funds, ``partitions`` and ``seed`` give the same groups on any cluster.
    """
    value, total = F.col("value"), F.sum("value")
    styles = materialize(
        positions.groupBy("etf_ticker").agg(
            F.count("*").alias("position_count"),
            total.alias("total_value"),
            (F.max(value) / total).alias("top_weight"),
            (F.sum(value * value) / total / total).alias("hhi"),
        )
    )
    axes = [
        F.log("position_count"),
        F.log("total_value"),
        F.col("top_weight"),
        F.col("hhi"),
    ]
    moments = styles.select(
        F.count("*"), F.array(*map(F.avg, axes)), F.array(*map(F.stddev_pop, axes))
    )
    funds, means, deviations = moments.first()
    if funds < 2:
        return styles.withColumn("cluster", F.lit(0))
    point = [
        (
            round_half_even((axis - mean) / deviation, 6)
            if deviation > _CONSTANT_FEATURE_THRESHOLD
            else F.lit(0.0)
        )
        for axis, mean, deviation in zip(axes, means, deviations)
    ]
    # The seed picks starting points by position, so the layout must follow from the funds alone.
    points = materialize(
        styles.repartition(partitions, "etf_ticker")
        .sortWithinPartitions("etf_ticker")
        .withColumn("features", array_to_vector(F.array(point)))
    )
    # Only the row solver copes with fewer distinct points than clusters.
    model = KMeans(
        k=clusters,
        seed=seed,
        maxIter=50,
        tol=0.01,
        solver="row",
        predictionCol="cluster",
    ).fit(points)
    return model.transform(points).drop("features")


def assign_peer_groups(members: DataFrame, passes: int = 2) -> DataFrame:
    """Put each fund in one ``group`` by label propagation between funds and tickers (Barber and Clark, 2009).

    ``members`` has one row per fund and ticker. Each votes, the more the rarer the ticker and the smaller the
    fund. Every ticker starts as a group. Funds and tickers then take turns to join the group that has most of their
    votes beyond its part of the whole market's, so a ticker that everybody holds brings no funds together.
    """
    holders = members.groupBy("holding_ticker").agg(F.count("*").alias("holders"))
    sized = join_lookup(
        join_lookup(members, holders, ["holding_ticker"]),
        _sizes(members),
        ["etf_ticker"],
    )
    links = materialize_columnar(
        sized.select(
            *POSITION_KEY,
            _fixed_point_reciprocal(F.sqrt("holders") * F.col("size")).alias("weight"),
        )
    )
    total = links.select(F.sum("weight")).first()[0]

    def regroup(votes: DataFrame, node: str) -> DataFrame:
        tally = materialize_columnar(
            votes.groupBy(node, "group").agg(F.sum("weight").alias("votes"))
        )
        market = tally.groupBy("group").agg(
            (F.sum("votes") / F.lit(total)).alias("market_part")
        )
        strengths = tally.groupBy(node).agg(F.sum("votes").alias("strength"))
        options = join_lookup(join_lookup(tally, market, ["group"]), strengths, [node])
        gain = F.col("votes") - F.col("strength") * F.col("market_part")
        return top_n_per_group(options, [node], [gain.desc(), "group"], 1).select(
            node, "group"
        )

    funds = regroup(links.withColumn("group", F.col("holding_ticker")), "etf_ticker")
    for _ in range(passes - 1):
        tickers = regroup(join_lookup(links, funds, ["etf_ticker"]), "holding_ticker")
        funds = regroup(join_lookup(links, tickers, ["holding_ticker"]), "etf_ticker")
    return funds


def suggest_positions(
    members: DataFrame, groups: DataFrame, count: int = 10
) -> DataFrame:
    """For each fund and ``method``, the ``count`` best of all tickers that it lacks, ranked.

    The method ``peers`` orders tickers by the votes of the fund's group, in which each fund spreads one vote over
    its holdings, then by their holders in the whole market, then by name. The baseline ``popularity`` leaves out the
    votes. All funds of a group share one order, so a fund's best new tickers are among the first ``count`` that it
    lacks of its group's or of the market's. Nothing else has to be paired with it.
    """
    funds = materialize_columnar(groups.join(_sizes(members), "etf_ticker"))
    holders = members.groupBy("holding_ticker").agg(F.count("*").alias("holders"))
    held = join_lookup(members, funds, ["etf_ticker"]).withColumn("market", F.lit(0))
    votes = held.groupBy("group", "holding_ticker").agg(
        F.sum(_fixed_point_reciprocal(F.col("size"))).alias("votes")
    )
    order = [null_to_zero("votes").desc(), F.desc("holders"), "holding_ticker"]
    from_peers = _get_top_unheld_tickers(
        held, join_lookup(votes, holders, ["holding_ticker"]), "group", order, count
    )
    from_market = _get_top_unheld_tickers(
        held, holders.withColumn("market", F.lit(0)), "market", order[1:], count
    )
    candidates = (
        from_market.withColumn("method", F.explode(F.lit(["peers", "popularity"])))
        .unionByName(
            from_peers.withColumn("method", F.lit("peers")), allowMissingColumns=True
        )
        .repartition("etf_ticker")
        .groupBy("method", *POSITION_KEY, "holders")
        .agg(F.max("votes").alias("votes"))
    )
    best = top_n_per_group(candidates, ["method", "etf_ticker"], order, count)
    return best.select("method", "etf_ticker", "rank", "holding_ticker")


def _get_top_unheld_tickers(
    held: DataFrame,
    tickers: DataFrame,
    scope: str,
    order: list[Column | str],
    count: int,
) -> DataFrame:
    """For each fund, the first ``count`` of the ``tickers`` of its ``scope`` that it has not ``held``.

    Even if it holds all the favourites, these are among the first ``size + count``. The places that it takes there are
    struck out, so a fund gives ``count`` rows at most however large it is.
    """
    ranked = rank_within_groups(tickers, [scope], order)
    reach = F.col("size") + count
    places = join_lookup(
        held, ranked.select(scope, "holding_ticker", "rank"), [scope, "holding_ticker"]
    )
    taken = F.collect_list(F.when(F.col("rank") <= reach, F.col("rank"))).alias("taken")
    funds = (
        places.repartition("etf_ticker").groupBy("etf_ticker", scope, "size").agg(taken)
    )
    free = F.slice(
        F.array_except(F.sequence(F.lit(1), reach), "taken"), 1, max(count, 0)
    )
    return join_lookup(
        funds.select("etf_ticker", scope, F.explode(free).alias("rank")),
        ranked,
        [scope, "rank"],
    )


def _sizes(members: DataFrame) -> DataFrame:
    return members.groupBy("etf_ticker").agg(F.count("*").alias("size"))


def _fixed_point_reciprocal(divisor: Column) -> Column:
    return F.ceil(_FIXED_POINT_SCALE / divisor)


def mark_bought(suggestions: DataFrame, later_lots: DataFrame) -> DataFrame:
    """Add whether the fund holds the suggested ticker in ``later_lots``."""
    held = later_lots.select(*POSITION_KEY, F.lit(True).alias("was_bought")).distinct()
    return (
        suggestions.join(held, POSITION_KEY, "left")
        .fillna({"was_bought": False})
        .select(*suggestions.columns, "was_bought")
    )
