"""Classify hosts as robots or humans based on their requests."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    col,
    count,
    count_if,
    hour,
    lit,
    ln,
    log1p,
    struct,
    when,
)

from hitledger.functions import clock, endpoints
from hitledger.functions import requests as R
from hitledger.models.evaluation import evaluate_roc_auc
from hitledger.sources.scratch import materialize

# Extensions of static assets that a browser fetches automatically to render a page.
ASSET_TYPES = (
    "css",
    "js",
    "gif",
    "jpg",
    "jpeg",
    "png",
    "svg",
    "ico",
    "webp",
    "woff",
    "woff2",
)

HOLDOUT_MODULUS = 4


def classify_robot_hosts(requests: DataFrame, labels: DataFrame) -> DataFrame:
    """Return every host with its label, if any, and a ``robot_score`` from 0 to 1.

    A random forest is trained on the hosts whose ``split`` is 'train'. Every fourth label is held
    out as 'test'. If the training set does not contain both classes, all hosts score 0.5.
    """
    features = build_behaviour_features(requests)
    is_training = col("split") == "train"
    hosts = materialize(
        features.join(get_latest_labels(labels), "host", "left").fillna(
            {"split": "unlabelled"}
        )
    )
    output_columns = ["host", "split", "is_robot"]
    if hosts.where(is_training).select("is_robot").distinct().count() < 2:
        return hosts.select(*output_columns, lit(0.5).alias("robot_score"))

    feature_columns = features.drop("host").columns
    hosts = VectorAssembler(inputCols=feature_columns, outputCol="features").transform(
        hosts
    )
    training = hosts.where(is_training).withColumn(
        "label", col("is_robot").cast("double")
    )
    model = RandomForestClassifier(numTrees=40, maxDepth=5, seed=1).fit(training)
    score = vector_to_array(col("probability"))[1]
    return model.transform(hosts).select(*output_columns, score.alias("robot_score"))


def robot_quality(scored: DataFrame) -> DataFrame:
    """Evaluate the robot scores on the test split with ``evaluate_roc_auc``."""
    return evaluate_roc_auc(
        scored.where(col("split") == "test"), "is_robot", "robot_score"
    )


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return each host's latest non-null label, with a ``split`` derived from the label id."""
    split = when(col("latest.label_id") % HOLDOUT_MODULUS == 0, "test").otherwise(
        "train"
    )
    return (
        labels.where(col("is_robot").isNotNull())
        .groupBy("host")
        .agg(F.max(struct("labelled_at", "label_id", "is_robot")).alias("latest"))
        .select("host", split.alias("split"), "latest.is_robot")
    )


def build_behaviour_features(requests: DataFrame) -> DataFrame:
    """Build numeric features per host from request content and timing, not from the hostname."""
    indicators = {
        "page": endpoints.is_page(),
        "asset": endpoints.file_extension().isin(*ASSET_TYPES),
        "robots_txt": col("endpoint") == "/robots.txt",
        "query": col("endpoint").contains("?"),
        "not_get": col("method") != "GET",
        "old_protocol": col("protocol") == "HTTP/1.0",
        "refused": col("status").between(400, 499),
        "cached": R.status_in(R.NOT_MODIFIED),
        "night": hour("time") < 6,
    }

    def distinct_ratio(column: Column) -> Column:
        return approx_count_distinct(column, rsd=0.1) / count("*")

    return (
        requests.where(R.has_host())
        .groupBy("host")
        .agg(
            ln(count("*")).alias("log_requests"),
            log1p(avg("content_size")).alias("log_avg_size"),
            distinct_ratio(col("endpoint")).alias("endpoint_variety"),
            distinct_ratio(clock.time_bucket_index(clock.MINUTE)).alias(
                "minute_variety"
            ),
            distinct_ratio(clock.log_date()).alias("date_variety"),
            *(
                (count_if(flag) / count("*")).alias(f"{name}_share")
                for name, flag in indicators.items()
            ),
        )
    )
