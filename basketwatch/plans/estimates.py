"""Jobs that produce estimates from sketches and ML models. Each model records its score alongside a baseline score."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwatch.operators import forecasts, peers, sketches
from basketwatch.operators.calendar import get_latest_date
from basketwatch.operators.snapshots import to_lots, get_valued_positions
from basketwatch.operators.trading import POSITION_KEY
from basketwatch.plans.inputs import LatestRunInputs, read_all_lots
from basketwatch.session import materialize
from basketwatch.sources.tables import FolderPaths, read_table
from basketwatch.sources.warehouse import Warehouse

# Default train/test split: the link model trains on requests before this timestamp and is evaluated on the rest.
LINK_MODEL_CUTOFF = datetime(2026, 4, 9, 7, tzinfo=UTC)


def approx_holder_counts(
    spark: SparkSession, tables: FolderPaths, output: str | None = None
) -> DataFrame:
    """Estimate each security's distinct holders per week and overall, from stored daily sketches."""
    daily_sketches = Warehouse(spark, output).save(
        "holder_sketches",
        sketches.build_holder_sketches(read_all_lots(spark, tables)),
        "run_date",
    )
    return sketches.estimate_holder_counts(daily_sketches)


def approx_lot_value_quantiles(spark: SparkSession, tables: FolderPaths) -> DataFrame:
    """Estimate quantiles of the reported lot values for each run, to detect drift in the incoming data."""
    return sketches.estimate_lot_value_quantiles(read_all_lots(spark, tables))


def stale_file_forecast(
    spark: SparkSession, tables: FolderPaths, output: str | None = None
) -> DataFrame:
    """Predict which funds' files will be stale on the latest run, so their downloads can be retried later."""
    file_log = read_table(spark, tables, "file_log")
    result = forecasts.fit_and_predict(
        forecasts.build_stale_file_dataset(file_log, get_latest_date(file_log))
    )
    Warehouse(spark, output).summarize("stale_file_forecast", **result.figures)
    return result.predictions.withColumnsRenamed(
        {"outcome": "is_stale", "probability": "stale_probability"}
    )


def net_buying_forecast(
    spark: SparkSession, tables: FolderPaths, output: str | None = None
) -> DataFrame:
    """Predict whether funds are net buyers of each security on the latest ledger date."""
    ledger = read_table(spark, tables, "share_ledger")
    result = forecasts.fit_and_predict(
        forecasts.build_net_buying_dataset(
            ledger, get_latest_date(ledger, "record_date")
        )
    )
    Warehouse(spark, output).summarize("net_buying_forecast", **result.figures)
    return result.predictions.withColumnsRenamed(
        {"outcome": "did_rise", "probability": "rise_probability"}
    )


def link_success_model(
    spark: SparkSession,
    tables: FolderPaths,
    output: str | None = None,
    cutoff: datetime = LINK_MODEL_CUTOFF,
) -> DataFrame:
    """Train a model on the request log to predict which links return a file, to replace the hand-tuned link score."""
    result = forecasts.fit_and_predict(
        forecasts.build_link_dataset(
            read_table(spark, tables, "fetch_responses"), cutoff
        )
    )
    Warehouse(spark, output).summarize("link_success_model", **result.figures)
    return result.predictions.withColumnsRenamed(
        {"outcome": "got_file", "probability": "file_probability"}
    )


def fund_style_clusters(
    spark: SparkSession, tables: FolderPaths, clusters: int = 6, partitions: int = 16
) -> DataFrame:
    """Cluster the funds in the latest run into peer groups by breadth, size and concentration."""
    return peers.cluster_funds_by_style(
        get_valued_positions(LatestRunInputs(spark, tables).lots), clusters, partitions
    )


def new_position_suggestions(
    spark: SparkSession, tables: FolderPaths, output: str | None = None, count: int = 10
) -> DataFrame:
    """Predict each fund's next purchases from the earliest run and evaluate them against the latest run.

    The baseline suggests the most widely held tickers that the fund does not hold.
    """
    holdings = read_table(spark, tables, "fund_holdings")
    first_date, last_date = holdings.select(
        F.min("run_date"), F.max("run_date")
    ).first()
    positions = materialize(
        to_lots(holdings.filter(F.col("run_date") == first_date))
        .select(*POSITION_KEY)
        .distinct()
    )
    latest_lots = to_lots(holdings.filter(F.col("run_date") == last_date))
    suggestions = peers.suggest_positions(
        positions, peers.assign_peer_groups(positions), count
    )
    evaluated = materialize(peers.mark_bought(suggestions, latest_lots))
    is_peer_method = F.col("method") == "peers"
    model_hits, baseline_hits = (
        evaluated.filter("was_bought")
        .select(F.count_if(is_peer_method), F.count_if(~is_peer_method))
        .first()
    )
    Warehouse(spark, output).summarize(
        "new_position_suggestions", model_hits=model_hits, baseline_hits=baseline_hits
    )
    return evaluated.filter(is_peer_method).drop("method")
