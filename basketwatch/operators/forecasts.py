"""Models trained on earlier runs to predict stale files, net buying and links that return a file.

Each model is defined by a dataset passed to :func:`fit_and_predict`. A row's features use only data
available before its outcome, so evaluating on the newest rows is free of data leakage.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from basketwatch import rules
from basketwatch.functions import links, urls
from basketwatch.functions.dates import weekday_lag
from basketwatch.functions.numbers import null_to_zero, round_half_even
from basketwatch.functions.text import contains_any_ignore_case, null_to_empty
from basketwatch.operators.freshness import freshness_status, get_last_file_per_fund
from basketwatch.operators.responses import REQUEST_KEY
from basketwatch.operators.trends import build_ledger_steps, ticker_history_window
from basketwatch.session import materialize

_HASHED_FEATURES = 1 << 14

# Much coarser than the floating-point noise from gradient summation order, so reruns are reproducible.
_PROBABILITY_DECIMALS = 4


class ForecastDataset(NamedTuple):
    """Model input. ``rows`` holds the ``keys``, ``outcome`` and ``is_new``; all other columns are features."""

    rows: DataFrame
    keys: Sequence[str]


class ForecastResult(NamedTuple):
    """The new rows with their ``outcome`` and ``probability``, plus error metrics for the model and baseline."""

    predictions: DataFrame
    figures: dict[str, float | None]


def fit_and_predict(dataset: ForecastDataset) -> ForecastResult:
    """Fit a logistic regression on the historical rows and score the new ones.

    The baseline always predicts the training set's positive rate. Errors are mean squared errors.
    """
    labeled_df = materialize(
        dataset.rows.withColumn("label", F.col("outcome").cast("double"))
    )
    train_df = labeled_df.filter(~F.col("is_new"))
    test_df = labeled_df.filter("is_new")
    train_count, positive_count = train_df.select(
        F.count("*"), F.count_if("outcome")
    ).first()
    if 0 < positive_count < train_count:
        feature_cols = [
            name
            for name in dataset.rows.columns
            if name not in (*dataset.keys, "outcome", "is_new")
        ]
        hasher = FeatureHasher(
            inputCols=feature_cols, outputCol="features", numFeatures=_HASHED_FEATURES
        )
        # A standard normal prior on every coefficient shrinks rare hosts and short histories toward the mean.
        estimator = LogisticRegression(
            regParam=1 / train_count, standardization=False, maxIter=40, tol=1e-5
        )
        test_df = estimator.fit(hasher.transform(train_df)).transform(
            hasher.transform(test_df)
        )
        probability = vector_to_array(F.col("probability"))[1]
    else:
        probability = F.lit((positive_count + 1) / (train_count + 2))
    predictions = materialize(
        test_df.select(
            *dataset.keys,
            "outcome",
            round_half_even(probability, _PROBABILITY_DECIMALS).alias("probability"),
        )
    )
    label = F.col("outcome").cast("double")
    metrics = predictions.select(
        F.count("*").alias("scored_cases"),
        F.avg((label - F.col("probability")) ** 2).alias("model_error"),
        F.avg(
            (label - (positive_count / train_count if train_count else 0.5)) ** 2
        ).alias("baseline_error"),
    ).first()
    return ForecastResult(
        predictions, {"training_cases": train_count, **metrics.asDict()}
    )


def _historical_log_odds(
    outcome: Column, window: WindowSpec, last: int | None = None
) -> Column:
    """Return the smoothed log odds of ``outcome`` over all preceding rows in the window, or only the ``last`` N."""
    preceding = window.rowsBetween(-last if last else Window.unboundedPreceding, -1)
    return F.log(
        (F.count_if(outcome).over(preceding) + 1)
        / (F.count_if(~outcome).over(preceding) + 1)
    )


def build_stale_file_dataset(
    file_log: DataFrame, latest_date: date | None
) -> ForecastDataset:
    """Build a dataset to predict stale fund files from the frequency, recency and severity of past staleness."""
    runs = get_last_file_per_fund(file_log).withColumn(
        "outcome", freshness_status() == "stale"
    )
    is_stale = F.col("outcome")
    window = Window.partitionBy("etf_ticker").orderBy("run_date")
    log_days_behind = F.when(is_stale, F.log(weekday_lag("file_date", "run_date") + 1))
    log_odds = _historical_log_odds(is_stale, window)
    was_stale = null_to_zero(F.lag(is_stale.cast("double")).over(window))
    features = {
        "habit": log_odds,
        "lately": _historical_log_odds(is_stale, window, last=4),
        "last_time": was_stale,
        "habit_if_last_time": log_odds * was_stale,
        "days_behind_last_time": null_to_zero(F.lag(log_days_behind).over(window)),
    }
    return _build_dataset(
        runs, ["etf_ticker", "run_date"], F.col("run_date") == latest_date, features
    )


def build_net_buying_dataset(
    ledger: DataFrame, latest_date: date | None
) -> ForecastDataset:
    """Build a dataset to predict net buying of a security from its earlier share and price changes."""
    changes = build_ledger_steps(ledger).withColumn(
        "outcome", F.col("shares") > F.col("old_shares")
    )
    window = ticker_history_window()
    share_sign = F.signum(F.col("shares") - F.col("old_shares"))
    price_sign = F.signum(F.col("price") - F.col("old_price"))
    features = {
        "habit": _historical_log_odds(F.col("outcome"), window),
        "stillness": _historical_log_odds(share_sign == 0, window),
        "moved_last_time": null_to_zero(F.lag(F.abs(share_sign)).over(window)),
        **{
            f"share_sign_{lag}": null_to_zero(F.lag(share_sign, lag).over(window))
            for lag in (1, 2, 3)
        },
        **{
            f"price_sign_{lag}": null_to_zero(F.lag(price_sign, lag).over(window))
            for lag in (1, 2)
        },
    }
    return _build_dataset(
        changes,
        ["holding_ticker", "record_date"],
        F.col("record_date") == latest_date,
        features,
    )


def build_link_dataset(responses: DataFrame, cutoff: datetime) -> ForecastDataset:
    """Build a dataset to predict whether a request returns a file, using only its URL, kind and attempt number."""
    url = F.col("url")
    returned_file = (
        (F.col("status") == 200)
        & (F.length("body") >= rules.MIN_FILE_BYTES)
        & ~contains_any_ignore_case(null_to_empty("content_type"), ["html", "json"])
    )
    requests = responses.select(
        *REQUEST_KEY,
        "kind",
        url,
        "fetched_at",
        returned_file.eqNullSafe(True).alias("outcome"),
    ).distinct()
    is_entry = F.col("kind") == "entry"
    extension = null_to_empty(urls.suffix(urls.path(url)))

    def cross_features(*cols: Column) -> Column:
        return F.concat_ws("|", *(col.cast("string") for col in cols))

    features = {
        "source": F.col("kind"),
        "host": cross_features(urls.extract_host(url), is_entry),
        "target": cross_features(
            extension,
            links.is_direct_link(url),
            contains_any_ignore_case(url, ["holding"]),
            is_entry,
        ),
        "source_and_target": cross_features(F.col("kind"), extension),
        "retry": cross_features(
            F.col("attempt"), url.rlike(rules.URL_DATE_PATTERN), is_entry
        ),
    }
    return _build_dataset(
        requests, REQUEST_KEY, F.col("fetched_at") >= cutoff, features
    )


def _build_dataset(
    df: DataFrame, keys: Sequence[str], is_new: Column, features: dict[str, Column]
) -> ForecastDataset:
    feature_cols = (feature.alias(name) for name, feature in features.items())
    return ForecastDataset(
        df.select(*keys, "outcome", is_new.alias("is_new"), *feature_cols), keys
    )
