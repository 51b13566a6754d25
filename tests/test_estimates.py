"""Check that sketches stay within their error bounds and models beat their baselines on held-out data."""

from datetime import timedelta

import numpy as np
import pytest

from basketwatch.plans import estimates
from basketwatch.plans.inputs_sql import LATEST_RUN, LOTS
from basketwatch.sources.warehouse import Warehouse
from tests.comparing import assert_matches_sql, run_sql
from tests.support import (
    InputTables,
    may,
    settings,
    read_table_rows,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def large_sample(data_root):
    return str(data_root / "sf0.1")


def test_approx_holder_counts_are_within_tolerance(spark, any_tables):
    exact_counts = run_sql(
        f"""WITH {LOTS}
        SELECT holding_ticker, period, count(DISTINCT etf_ticker) AS holders
        FROM (SELECT *, unnest([strftime(date_trunc('week', run_date), '%Y-%m-%d'), 'all']) AS period FROM lots)
        GROUP BY ALL ORDER BY ALL""",
        any_tables,
    ).to_pylist()
    approx_counts = collect_sorted_tuples(
        estimates.approx_holder_counts(spark, any_tables)
    )
    assert [row[:2] for row in approx_counts] == [
        (row["holding_ticker"], row["period"]) for row in exact_counts
    ]
    assert [row[2] for row in approx_counts] == pytest.approx(
        [row["holders"] for row in exact_counts], rel=0.03
    )


def test_stored_sketches_merge_with_later_dates(spark, tables, tmp_path, output):
    tables.add_holdings([(may(4), f"F{i}", "ALFA", 1.0) for i in range(30_000)])
    estimates.approx_holder_counts(spark, tables.path, output)
    incremental_path = InputTables(tmp_path / "later").add_holdings(
        [(may(5), f"F{i}", "ALFA", 1.0) for i in range(20_000, 50_000)]
    )
    assert dict(
        collect_sorted_tuples(
            estimates.approx_holder_counts(spark, incremental_path, output),
            "period",
            "holder_estimate",
        )
    ) == pytest.approx({"2026-05-04": 50_000, "all": 50_000}, rel=0.03)


def test_approx_quantiles_are_within_rank_error_bound(spark, any_tables):
    query = f"""WITH {LOTS}
        SELECT run_date, list(market_value ORDER BY market_value) AS sorted
        FROM lots WHERE market_value IS NOT NULL GROUP BY ALL"""
    values_by_date = {
        row["run_date"]: row["sorted"] for row in run_sql(query, any_tables).to_pylist()
    }
    quantiles = collect_sorted_tuples(
        estimates.approx_lot_value_quantiles(spark, any_tables)
    )
    assert [row[:3] for row in quantiles] == [
        (day, percentile, len(values_by_date[day]))
        for day in sorted(values_by_date)
        for percentile in (1, 25, 50, 75, 99)
    ]
    for day, percentile, count, estimate in quantiles:
        ranks = np.flatnonzero(np.array(values_by_date[day]) == estimate) + 1
        assert np.abs(ranks - percentile / 100 * count).min() <= 0.002 * count + 1


@pytest.mark.parametrize(
    ("job", "error_ratio"),
    [
        (estimates.stale_file_forecast, 0.7),
        (estimates.net_buying_forecast, 0.95),
        (estimates.link_success_model, 0.85),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_forecasts_beat_historical_base_rate(
    spark, large_sample, output, job, error_ratio
):
    predictions = collect_sorted_tuples(job(spark, large_sample, output))
    metrics = Warehouse(spark, output).summary(job.__name__)
    assert all(0 <= probability <= 1 for *_, probability in predictions)
    assert metrics["model_error"] == pytest.approx(
        np.mean(
            [(probability - outcome) ** 2 for *_, outcome, probability in predictions]
        )
    )
    assert metrics["model_error"] <= error_ratio * metrics["baseline_error"]


def drop_outcomes(predictions_df):
    return [
        (*keys, probability)
        for *keys, _, probability in collect_sorted_tuples(predictions_df)
    ]


def test_stale_file_forecast_has_no_target_leakage(spark, awkward, tables):
    rows = [
        row | {"file_date": may(1)} if row["run_date"] == may(12) else row
        for row in read_table_rows(awkward, "file_log")
    ]
    perturbed_df = estimates.stale_file_forecast(spark, tables.add("file_log", rows))
    assert drop_outcomes(perturbed_df) == drop_outcomes(
        estimates.stale_file_forecast(spark, awkward)
    )
    assert collect_sorted_tuples(perturbed_df, "etf_ticker", "is_stale") == sorted(
        {(row["etf_ticker"], True) for row in rows if row["run_date"] == may(12)}
    )


def test_net_buying_forecast_has_no_target_leakage(spark, awkward, tables):
    rows = [
        (
            row
            | {
                "total_market_shares": row["total_market_shares"] * 9,
                "price": 1.0,
                "volume": None,
            }
            if row["record_date"] == may(24)
            else row
        )
        for row in read_table_rows(awkward, "share_ledger")
    ]
    perturbed_df = estimates.net_buying_forecast(
        spark, tables.add("share_ledger", rows)
    )
    assert drop_outcomes(perturbed_df) == drop_outcomes(
        estimates.net_buying_forecast(spark, awkward)
    )
    assert collect_sorted_tuples(perturbed_df.select("did_rise").distinct()) == [
        (True,)
    ]


def test_link_success_model_has_no_target_leakage(spark, awkward, tables):
    null_response_fields = dict.fromkeys(
        ["final_url", "status", "content_type", "content_disposition", "body"]
    )
    rows = [
        (
            row | null_response_fields
            if row["fetched_at"] >= estimates.LINK_MODEL_CUTOFF
            else row
        )
        for row in read_table_rows(awkward, "fetch_responses")
    ]
    original_df = estimates.link_success_model(spark, awkward)
    assert drop_outcomes(
        estimates.link_success_model(spark, tables.add("fetch_responses", rows))
    ) == drop_outcomes(original_df)
    outcomes_sql = """
        SELECT DISTINCT job_id, attempt, seq,
               coalesce(status = 200 AND octet_length(body) >= 200, false)
               AND NOT regexp_matches(lower(coalesce(content_type, '')), 'html|json') AS got_file
        FROM fetch_responses WHERE fetched_at >= '2026-04-09 07:00:00+00'"""
    assert_matches_sql(original_df.drop("file_probability"), outcomes_sql, awkward)


def test_forecast_without_history_defaults_to_half_probability(spark, tables):
    path = tables.add("file_log", [("a", may(7), "AAA", may(7) - timedelta(days=9))])
    assert collect_sorted_tuples(estimates.stale_file_forecast(spark, path)) == [
        ("AAA", may(7), True, 0.5)
    ]


def test_style_clusters_are_compact_and_deterministic(spark, any_tables):
    clustered_df = estimates.fund_style_clusters(spark, any_tables)
    features_sql = f"""WITH {LOTS}
        SELECT etf_ticker, count(*) AS position_count, sum(value) AS total_value, max(value) / sum(value) AS top_weight,
               sum(value ^ 2) / sum(value) ^ 2 AS hhi
        FROM positions WHERE run_date = {LATEST_RUN} AND value > 0 GROUP BY ALL"""
    assert_matches_sql(clustered_df.drop("cluster"), features_sql, any_tables)

    funds = clustered_df.toPandas()
    features = np.column_stack(
        [
            np.log(funds.position_count),
            np.log(funds.total_value),
            funds.top_weight,
            funds.hhi,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    cluster_ids, assignments = np.unique(funds.cluster, return_inverse=True)
    squared_distances = np.column_stack(
        [
            ((features - features[funds.cluster == cluster_id].mean(axis=0)) ** 2).sum(
                axis=1
            )
            for cluster_id in cluster_ids
        ]
    )
    assert set(cluster_ids) <= set(range(6))
    assert np.mean(squared_distances.argmin(axis=1) == assignments) >= 0.95
    assert (
        np.choose(assignments, squared_distances.T).sum() <= 0.45 * (features**2).sum()
    )
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        assert collect_sorted_tuples(
            estimates.fund_style_clusters(spark, any_tables), "etf_ticker", "cluster"
        ) == collect_sorted_tuples(clustered_df, "etf_ticker", "cluster")


def test_identical_funds_form_one_cluster(spark, tables):
    path = tables.add_holdings([(may(7), fund, "ALFA", 1.0, 5.0) for fund in "ABC"])
    assert (
        collect_sorted_tuples(estimates.fund_style_clusters(spark, path), "cluster")
        == [(0,)] * 3
    )


def test_suggestions_are_eligible_and_complete(spark, any_tables, output):
    positions = run_sql(f"WITH {LOTS} FROM positions", any_tables).to_pandas()
    initial_holdings, latest_holdings = (
        positions[positions.run_date == day]
        .groupby("etf_ticker")
        .holding_ticker.agg(set)
        .to_dict()
        for day in (positions.run_date.min(), positions.run_date.max())
    )
    tickers_by_popularity = sorted(
        set().union(*initial_holdings.values()),
        key=lambda ticker: (
            -sum(ticker in held for held in initial_holdings.values()),
            ticker,
        ),
    )
    baseline_suggestions = {
        fund: [ticker for ticker in tickers_by_popularity if ticker not in held][:10]
        for fund, held in initial_holdings.items()
    }

    suggestions = collect_sorted_tuples(
        estimates.new_position_suggestions(spark, any_tables, output)
    )
    assert [row[:2] for row in suggestions] == [
        (fund, rank + 1)
        for fund in sorted(initial_holdings)
        for rank in range(len(baseline_suggestions[fund]))
    ]
    assert len({(fund, ticker) for fund, _, ticker, _ in suggestions}) == len(
        suggestions
    )
    for fund, _, ticker, was_bought in suggestions:
        assert ticker in tickers_by_popularity and ticker not in initial_holdings[fund]
        assert was_bought == (ticker in latest_holdings.get(fund, ()))
    assert Warehouse(spark, output).summary("new_position_suggestions") == {
        "model_hits": sum(row[3] for row in suggestions),
        "baseline_hits": sum(
            ticker in latest_holdings.get(fund, ())
            for fund, tickers in baseline_suggestions.items()
            for ticker in tickers
        ),
    }


def test_suggestions_beat_popularity_baseline(spark, large_sample, output):
    estimates.new_position_suggestions(spark, large_sample, output)
    metrics = Warehouse(spark, output).summary("new_position_suggestions")
    assert metrics["model_hits"] > 2 * metrics["baseline_hits"]


def test_suggestions_match_brute_force_scoring(spark, sample):
    first_run_filter = "run_date = (SELECT min(run_date) FROM fund_holdings)"
    table = run_sql(
        f"WITH {LOTS} SELECT etf_ticker, holding_ticker FROM positions WHERE {first_run_filter}",
        sample,
    )
    (funds, fund_indices), (tickers, ticker_indices) = (
        np.unique(column.to_pylist(), return_inverse=True) for column in table.columns
    )
    holdings_matrix = np.zeros((len(funds), len(tickers)))
    holdings_matrix[fund_indices, ticker_indices] = 1
    holder_counts = holdings_matrix.sum(axis=0)
    position_counts = holdings_matrix.sum(axis=1, keepdims=True)
    weights = holdings_matrix * np.ceil(
        1e9 / (np.sqrt(holder_counts) * position_counts)
    )

    def propagate_labels(edge_weights, labels):
        label_weights = edge_weights @ (labels[:, None] == np.arange(len(tickers)))
        modularity_gains = label_weights - edge_weights.sum(axis=1, keepdims=True) * (
            label_weights.sum(axis=0) / edge_weights.sum()
        )
        return np.where(label_weights > 0, modularity_gains, -np.inf).argmax(axis=1)

    communities = propagate_labels(
        weights,
        propagate_labels(weights.T, propagate_labels(weights, np.arange(len(tickers)))),
    )
    score_matrix = (communities[:, None] == communities) @ (
        holdings_matrix * np.ceil(1e9 / position_counts)
    )
    expected = [
        (fund, rank, tickers[ticker_index])
        for fund, held, scores in zip(funds, holdings_matrix, score_matrix)
        for rank, ticker_index in enumerate(
            np.lexsort((-holder_counts, -scores, held))[:10], 1
        )
    ]
    assert (
        collect_sorted_tuples(
            estimates.new_position_suggestions(spark, sample).drop("was_bought")
        )
        == expected
    )
