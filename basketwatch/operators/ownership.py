"""The ownership graph of funds and securities on a single run date, including funds of funds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwatch.operators.graphs import shortest_paths
from basketwatch.operators.skew import join_many_to_many, join_lookup
from basketwatch.session import materialize

# Iterations between checkpoints share one query plan and reuse a single shuffle of the edges. Losing an
# executor recomputes at most this many iterations.
_ITERATIONS_PER_CHECKPOINT = 5

_NODE_TYPES = {"etf_ticker": "fund", "holding_ticker": "security"}


def _with_value_fraction(
    positions: DataFrame, group_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with each position's fraction of the total ``value`` per ``group_col`` (fund or ticker)."""
    totals = positions.groupBy(group_col).agg(F.sum("value").alias(output_col))
    return join_lookup(positions, totals, [group_col]).withColumn(
        output_col, F.col("value") / F.col(output_col)
    )


def _get_fund_tickers(df: DataFrame) -> DataFrame:
    return df.select(F.col("etf_ticker").alias("holding_ticker")).distinct()


def find_nested_funds(lots: DataFrame) -> DataFrame:
    """Return the funds that each fund holds directly or transitively, flagging circular ownership."""
    direct_holdings = join_lookup(
        lots, _get_fund_tickers(lots), ["holding_ticker"], "left_semi"
    )
    paths = shortest_paths(direct_holdings.select("etf_ticker", "holding_ticker")).toDF(
        "etf_ticker", "held_fund", "depth"
    )
    reversed_paths = paths.select(
        F.col("held_fund").alias("etf_ticker"),
        F.col("etf_ticker").alias("held_fund"),
        F.lit(True).alias("is_circular"),
    )
    return paths.join(reversed_paths, ["etf_ticker", "held_fund"], "left").fillna(
        {"is_circular": False}
    )


def compute_look_through_weights(
    positions: DataFrame, max_depth: int = 10
) -> DataFrame:
    """Compute fund-of-funds weights by expanding held funds into their own holdings, ``max_depth`` levels deep.

    Only the small fund-to-fund table is iterated. For each root fund it tracks the cumulative weight of all paths
    to a held fund (``reached``) and the weight of the paths at the current depth (``longest``). Security weights
    are joined once, at the end. Weight left in funds because of cycles is flagged ``is_unresolved``.
    """
    if max_depth < 1:
        raise ValueError("levels must be at least 1")
    is_fund = F.col("is_unresolved")
    weight = F.col("weight")
    funds = _get_fund_tickers(positions).withColumn("is_unresolved", F.lit(True))
    weights = materialize(
        join_lookup(
            _with_value_fraction(positions, "etf_ticker", "weight"),
            funds,
            ["holding_ticker"],
            "left",
        )
        .fillna({"is_unresolved": False})
        .select(F.col("etf_ticker").alias("fund"), "holding_ticker", weight, is_fund)
    )
    fund_edges = materialize(weights.filter(is_fund))
    roots = materialize(
        fund_edges.select(
            F.col("fund").alias("etf_ticker"), "fund", F.lit(1.0).alias("reached")
        ).distinct()
    )
    paths = fund_edges.select(
        F.col("fund").alias("etf_ticker"),
        F.col("holding_ticker").alias("fund"),
        weight.alias("reached"),
        weight.alias("longest"),
    )

    def extend_paths(current_paths: DataFrame, holdings: DataFrame) -> DataFrame:
        holders = current_paths.unionByName(roots, allowMissingColumns=True)
        return join_many_to_many(holders, holdings, ["fund"], "etf_ticker")

    for _ in range(1, max_depth):
        paths = materialize(
            extend_paths(paths, fund_edges)
            .groupBy("etf_ticker", F.col("holding_ticker").alias("fund"))
            .agg(
                *(
                    F.sum(F.col(name) * weight).alias(name)
                    for name in ("reached", "longest")
                )
            )
        )
    return (
        extend_paths(paths, weights)
        .groupBy("etf_ticker", "holding_ticker", is_fund)
        .agg(
            F.sum(
                F.when(is_fund, F.col("longest")).otherwise(F.col("reached")) * weight
            ).alias("weight")
        )
        .filter(weight.isNotNull())
        .select("etf_ticker", "holding_ticker", weight, is_fund)
    )


def compute_pagerank(
    positions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of funds and securities over value-weighted edges. The scores sum to 1.

    The graph is bipartite, so each pass propagates scores in one direction only and carries two
    consecutive iterations, ``earlier`` and ``later``. This halves the work compared with updating
    both sides. Scores are kept as multiples of 1 / N and normalized at the end.
    """
    edges = positions = materialize(positions)
    for node_col in _NODE_TYPES:
        edges = _with_value_fraction(edges, node_col, f"part_of_{node_col}")
    edges = materialize(edges.drop("value"))

    initial_scores = {"earlier": F.lit(None).cast("double"), "later": F.lit(1.0)}
    scores = positions.select("holding_ticker").distinct().withColumns(initial_scores)
    for iteration in range(1, iterations + 1):
        scores = _propagate_scores(edges, scores, damping)
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
            scores = materialize(scores)

    # One extra pass scores the opposite side, whose final iteration ends up in the "earlier" column.
    opposite_scores = _propagate_scores(edges, scores, damping)
    nodes = materialize(
        _to_node_scores(scores, "later").unionByName(
            _to_node_scores(opposite_scores, "earlier")
        )
    )
    return nodes.withColumn("score", F.try_divide("score", F.lit(nodes.count())))


def _propagate_scores(edges: DataFrame, scores: DataFrame, damping: float) -> DataFrame:
    """Compute the opposite side's next scores. Null inputs precede the first iteration and yield the initial score."""
    src_col = scores.columns[0]
    (dst_col,) = _NODE_TYPES.keys() - {src_col}

    def next_score(score_col: str) -> Column:
        contributions = F.sum(F.col(score_col) * F.col(f"part_of_{src_col}"))
        return F.coalesce(1 - damping + damping * contributions, F.lit(1.0)).alias(
            score_col
        )

    return (
        join_lookup(edges, scores, [src_col])
        .groupBy(dst_col)
        .agg(next_score("earlier"), next_score("later"))
    )


def _to_node_scores(scores: DataFrame, score_col: str) -> DataFrame:
    node_col = scores.columns[0]
    return scores.select(F.lit(_NODE_TYPES[node_col]), node_col, score_col).toDF(
        "node_type", "node", "score"
    )
