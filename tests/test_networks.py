"""Check graph results against matrix-based reference implementations and hand-built graphs."""

import random
from itertools import combinations

import numpy as np
import pytest

from basketwatch.operators.graphs import connected_components, shortest_paths
from basketwatch.plans import networks, networks_sql
from basketwatch.plans.inputs_sql import LATEST_RUN, LOTS
from tests.comparing import assert_matches_sql, assert_rows_equal, run_sql
from tests.support import may, collect_sorted_tuples


def pivot_values_by_fund_and_ticker(tables):
    positions = run_sql(
        f"WITH {LOTS} FROM positions WHERE run_date = {LATEST_RUN} AND value > 0",
        tables,
    ).to_pandas()
    return positions.pivot(
        index="etf_ticker", columns="holding_ticker", values="value"
    ).fillna(0)


def make_holdings(tickers_by_fund):
    return [
        (may(7), fund, ticker, 1.0, 1.0)
        for fund, tickers in tickers_by_fund.items()
        for ticker in tickers
    ]


def test_look_through_matches_ten_rounds_of_fund_expansion(spark, any_tables):
    values = pivot_values_by_fund_and_ticker(any_tables)
    weights = values.div(values.sum(axis=1), axis=0)
    funds = [ticker for ticker in weights.columns if ticker in weights.index]
    current = weights[weights[funds].sum(axis=1) > 0].copy()
    for _ in range(10):
        indirect_weights = current[funds].to_numpy() @ weights.loc[funds].to_numpy()
        current[funds] = 0.0
        current += indirect_weights
    expected = [
        (fund, ticker, weight, ticker in funds)
        for (fund, ticker), weight in current.stack().items()
        if weight
    ]
    assert_rows_equal(networks.fund_look_through(spark, any_tables), expected)


def compute_expected_centrality(tables, iterations):
    pivoted = pivot_values_by_fund_and_ticker(tables)
    values = pivoted.to_numpy()
    num_nodes = sum(pivoted.shape)
    fund_scores, security_scores = (
        np.full(size, 1 / num_nodes) for size in pivoted.shape
    )
    for _ in range(iterations):
        fund_scores, security_scores = (
            0.15 / num_nodes + 0.85 * values @ (security_scores / values.sum(axis=0)),
            0.15 / num_nodes + 0.85 * (fund_scores / values.sum(axis=1)) @ values,
        )
    return [
        *(("fund", *node) for node in zip(pivoted.index, fund_scores.tolist())),
        *(
            ("security", *node)
            for node in zip(pivoted.columns, security_scores.tolist())
        ),
    ]


def test_centrality_matches_power_iteration(spark, any_tables):
    assert_rows_equal(
        networks.ownership_centrality(spark, any_tables),
        compute_expected_centrality(any_tables, 20),
    )


@pytest.mark.parametrize("iterations", [0, 3])
def test_centrality_with_custom_iteration_count(spark, awkward, iterations):
    assert_rows_equal(
        networks.ownership_centrality(spark, awkward, iterations),
        compute_expected_centrality(awkward, iterations),
    )


def test_overlap_threshold_is_inclusive(spark, tables):
    path = tables.add_holdings(
        make_holdings({"A": "ABCDEFG", "B": "ABCDEFGHIJ", "C": "ABCDEFGKLMN"})
    )
    assert collect_sorted_tuples(networks.fund_overlap_pairs(spark, path)) == [
        ("A", "B", 7, 10, 7, 0.7)
    ]


@pytest.mark.parametrize("threshold", [0.3, 1.0])
def test_overlap_pairs_match_brute_force_at_custom_thresholds(spark, tables, threshold):
    rng = random.Random(3)
    holdings = {
        f"F{i:03}": set(rng.sample("ABCDEFGHIJKL", rng.randint(1, 9)))
        for i in range(120)
    }
    expected = [
        (a, b)
        for a, b in combinations(holdings, 2)
        if len(holdings[a] & holdings[b]) / len(holdings[a] | holdings[b]) >= threshold
    ]
    pairs_df = networks.fund_overlap_pairs(
        spark, tables.add_holdings(make_holdings(holdings)), threshold
    )
    assert collect_sorted_tuples(pairs_df, "fund_a", "fund_b") == expected


def test_large_groups_of_duplicates_and_near_duplicates_are_not_truncated(
    spark, tables
):
    duplicates = {f"COPY{i}": "ABCDEFGH" for i in range(520)}
    near_duplicates = {f"NEAR{i}": [*"ABCDEFGH", f"OWN{i}"] for i in range(520)}
    path = tables.add_holdings(
        make_holdings(duplicates | near_duplicates | {"ALONE": "A"})
    )
    assert (
        networks.fund_overlap_pairs(spark, path)
        .select("fund_a", "fund_b")
        .distinct()
        .count()
        == 1040 * 1039 // 2
    )
    families_df = (
        networks.fund_families(spark, path)
        .groupBy("family_id", "family_size", "link_count")
        .count()
    )
    assert collect_sorted_tuples(families_df) == [
        ("ALONE", 1, 0, 1),
        ("COPY0", 1040, 1039, 1040),
    ]


def test_long_chain_of_overlapping_funds_forms_one_family(spark, tables):
    fund_ids = random.Random(5).sample(range(100, 140), 40)
    path = tables.add_holdings(
        make_holdings(
            {
                f"F{fund_id}": [f"T{start + k}" for k in range(6)]
                for start, fund_id in enumerate(fund_ids)
            }
        )
    )
    families_df = networks.fund_families(spark, path)
    assert_matches_sql(families_df, networks_sql.FAMILIES, path)
    assert collect_sorted_tuples(
        families_df.select("family_id", "family_size").distinct()
    ) == [("F100", 40)]


def test_connected_components_on_random_graph(spark):
    rng = random.Random(7)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [
        (900, 900)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if len(component) > 1
    )
    assert (
        collect_sorted_tuples(
            connected_components(spark.createDataFrame(edges, "a int, b int"))
        )
        == expected
    )


def test_shortest_paths_on_directed_cycle(spark):
    edges_df = spark.createDataFrame(
        [(node, (node + 1) % 21) for node in range(21)], "a int, b int"
    )
    assert collect_sorted_tuples(shortest_paths(edges_df)) == [
        (a, b, (b - a - 1) % 21 + 1) for a in range(21) for b in range(21)
    ]
