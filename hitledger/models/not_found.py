"""Predict which requests return a 404, so that unexpected failures stand out."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    least,
    lit,
    when,
    zeroifnull,
)

from hitledger.functions import clock, endpoints
from hitledger.functions import requests as R
from hitledger.models.evaluation import evaluate_roc_auc
from hitledger.sources.scratch import materialize

HALF_LIFE = 7 * clock.DAY

# Cap the exponential decay so that the weights of old requests do not underflow to zero.
_MAX_HALF_LIVES = 100


def predict_not_found(requests: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the outcome and predicted 404 ``probability`` of each request from ``cutoff`` on.

    The model backs off through 404 rates fitted before the cutoff: by path, by file name, by file
    extension, and overall. Each rate is smoothed towards the next with a prior weight of one
    observation. Per-path rates are weighted towards recent requests, because pages are removed
    and restored.
    """
    is_training = col("time") < clock.timestamp_literal(cutoff)
    holdout = requests.where(~is_training).withColumn("path", endpoints.path())
    path_rates = materialize(_compute_path_rates(requests.where(is_training), cutoff))
    probabilities = materialize(
        _apply_backoff_smoothing(holdout.select("path").distinct(), path_rates)
    )
    return holdout.join(probabilities, "path").select(
        "request_id", R.is_not_found().alias("is_not_found"), "probability"
    )


def prediction_quality(scored: DataFrame) -> DataFrame:
    """Evaluate the predicted 404 probabilities with ``evaluate_roc_auc``."""
    return evaluate_roc_auc(scored, "is_not_found", "probability")


def _compute_path_rates(training: DataFrame, cutoff: datetime) -> DataFrame:
    age_seconds = (
        clock.to_epoch_seconds(clock.timestamp_literal(cutoff))
        - clock.to_epoch_seconds()
    )
    recency_weight = F.pow(0.5, least(age_seconds / HALF_LIFE, lit(_MAX_HALF_LIVES)))
    not_found_weight = F.sum(when(R.is_not_found(), col("weight")).otherwise(0))
    return (
        training.withColumn("weight", recency_weight)
        .groupBy(endpoints.path().alias("path"))
        .agg(
            (not_found_weight / F.sum("weight")).alias("rate"),
            count("*").alias("observations"),
        )
    )


def _apply_backoff_smoothing(paths: DataFrame, path_rates: DataFrame) -> DataFrame:
    """Estimate each path's ``probability``, smoothing from the global rate down to its own."""
    global_rate = path_rates.agg(
        (zeroifnull(F.sum("rate")) + 0.5) / (count("*") + 1)
    ).scalar()
    backoff_levels = [
        (
            key,
            materialize(
                path_rates.groupBy(key.alias("key")).agg(avg("rate"), count("*"))
            ),
        )
        for key in (endpoints.file_extension("path"), endpoints.file_name("path"))
    ]
    weight = col("observations")
    smoothed_rate = (col("rate") * weight + col("probability")) / (weight + 1)
    paths = paths.withColumn("probability", global_rate)
    for key, level_rates in [*backoff_levels, (col("path"), path_rates)]:
        joined = paths.join(
            level_rates.toDF("key", "rate", "observations"), key == col("key"), "left"
        )
        paths = joined.select(
            "path", coalesce(smoothed_rate, "probability").alias("probability")
        )
    return paths
