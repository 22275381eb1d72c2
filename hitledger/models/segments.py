"""Segment hosts by their behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    ln,
    log1p,
    stddev_pop,
)

from hitledger.functions import endpoints
from hitledger.functions import requests as R
from hitledger.sources.scratch import materialize

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_ZERO_VARIANCE_TOLERANCE = 1e-12


def cluster_hosts(requests: DataFrame, k: int = 5, n_init: int = 3) -> DataFrame:
    """Return each host with four features and its ``segment``, from 0 to ``k`` - 1.

    Segments are k-means clusters of the standardized features. K-means can converge to a poor
    local optimum, so the lowest-cost model from ``n_init`` initializations is used.
    """
    features = {
        "log_requests": ln(count("*")),
        "not_found_share": count_if(R.is_not_found()) / count("*"),
        "page_share": count_if(endpoints.is_page()) / count("*"),
        "log_avg_size": log1p(avg("content_size")),
    }
    per_host = requests.where(R.has_host()).groupBy("host")
    hosts = materialize(
        per_host.agg(*(expr.alias(name) for name, expr in features.items()))
    )
    feature_stats = hosts.agg(
        *(array(avg(name), stddev_pop(name)) for name in features)
    ).first()
    standardized = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(features, feature_stats)
        if stddev and stddev > _ZERO_VARIANCE_TOLERANCE
    ]
    if not standardized:
        return hosts.withColumn("segment", lit(0))

    host_vectors = hosts.withColumn("features", array_to_vector(array(*standardized)))
    kmeans = KMeans(k=k, maxIter=50, tol=0.01, predictionCol="segment")
    models = (kmeans.setSeed(seed).fit(host_vectors) for seed in range(n_init))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(host_vectors).drop("features")
