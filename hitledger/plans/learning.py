"""Queries that train a model on the request history and return its output.

Predictive queries also store and log evaluation metrics on held-out data.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hitledger.jobs.scoring import publish_scores
from hitledger.models import anomalies, forecast, not_found, robots, segments, templates
from hitledger.models.recommend import PageRecommender
from hitledger.sources.store import Store
from hitledger.sources.tables import read_history, read_table

FORECAST_CUTOFF = datetime(2024, 2, 23)
RECOMMENDATION_CUTOFF = datetime(2024, 2, 1)
NOT_FOUND_CUTOFF = datetime(2024, 2, 15)


def forecast_hourly_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one week of hourly request counts from past daily and weekly seasonality."""
    hourly = forecast.forecast_hourly_requests(
        read_history(spark, data_dir), FORECAST_CUTOFF
    )
    stored = publish_scores(
        Store.temporary(spark), "forecast", hourly, forecast.forecast_errors
    )
    return stored.drop("baseline")


def classify_robot_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each host is a robot, training on labelled hosts."""
    labels = read_table(spark, data_dir, "host_labels")
    scores = robots.classify_robot_hosts(read_history(spark, data_dir), labels)
    return publish_scores(
        Store.temporary(spark), "robot_scores", scores, robots.robot_quality
    )


def cluster_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hosts into five behavioural segments."""
    return segments.cluster_hosts(read_history(spark, data_dir))


def recommend_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unvisited pages for each host."""
    model = PageRecommender(read_history(spark, data_dir), RECOMMENDATION_CUTOFF)
    return publish_scores(
        Store.temporary(spark), "pages", model.recommendations(), model.hits
    )


def predict_not_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the 404 probability of each request after the cutoff, training on earlier ones."""
    scores = not_found.predict_not_found(
        read_history(spark, data_dir), NOT_FOUND_CUTOFF
    )
    return publish_scores(
        Store.temporary(spark), "not_found", scores, not_found.prediction_quality
    )


def anomalous_host_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly score and most anomalous feature for each host and date."""
    return anomalies.anomalous_host_days(read_history(spark, data_dir))


def endpoint_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by inferred route template."""
    return templates.endpoint_templates(read_history(spark, data_dir))
