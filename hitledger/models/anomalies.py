"""Unsupervised anomaly detection.

As in ECOD (Li et al., 2022), a metric's surprisal is the negative log of the fraction of
host-days on which it is at least as high. This makes no distributional assumptions and is
robust to outliers. The anomaly score is the L2 norm of the surprisals: several metrics rise
together on any busy day, so a plain sum would mask a single extreme value.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    count,
    count_if,
    desc,
    element_at,
    floor,
    hypot,
    lit,
    ln,
    log2,
    percentile_approx,
    posexplode,
)
from pyspark.sql.types import DoubleType

from hitledger.functions import clock
from hitledger.functions import requests as R
from hitledger.functions.arrays import constant_array
from hitledger.operators.audience import filter_attributable
from hitledger.sources.scratch import materialize

COMMON_METHODS = ("GET", "POST")

# Metrics are compared on a log scale with this many bins per doubling.
_BINS_PER_DOUBLING = 8


def anomalous_host_days(requests: DataFrame, contamination: float = 0.01) -> DataFrame:
    """Return each host and date with its metrics, an ``anomaly_score`` and the main ``reason``.

    ``is_anomalous`` flags approximately the top ``contamination`` fraction of rows by score.
    """
    host_days = materialize(compute_host_day_metrics(requests))
    metric_names = host_days.drop("host", "log_date").columns
    surprisals = array(*_surprisal_scores(host_days, metric_names))
    top_metric_position = array_position("surprises", array_max("surprises")).cast(
        "int"
    )
    scored = host_days.withColumn("surprises", surprisals).select(
        *host_days.columns,
        aggregate("surprises", lit(0.0), hypot).alias("anomaly_score"),
        element_at(lit(metric_names), top_metric_position).alias("reason"),
    )
    threshold = scored.agg(
        percentile_approx("anomaly_score", 1 - contamination)
    ).scalar()
    return scored.withColumn("is_anomalous", col("anomaly_score") > threshold)


def compute_host_day_metrics(requests: DataFrame) -> DataFrame:
    """Compute metrics per host and date that indicate scanning, scraping, flooding or polling."""
    keys = ["host", "log_date"]
    dated_requests = filter_attributable(requests).withColumn(
        "log_date", clock.log_date()
    )
    request_metrics = (
        dated_requests.groupBy(*keys, "endpoint")
        .agg(
            R.requests(),
            R.total_bytes(),
            R.not_found_count(),
            count_if(col("status").between(400, 499) & ~R.is_not_found()).alias(
                "refused"
            ),
            count_if(~col("method").isin(*COMMON_METHODS)).alias("unusual_methods"),
        )
        .groupBy(*keys)
        .agg(
            *R.sums("requests", "total_bytes", "refused", "unusual_methods"),
            count("*").alias("endpoints"),
            count_if(col("not_found") > 0).alias("missing_endpoints"),
            F.max("requests").alias("most_repeats"),
        )
    )
    timing_metrics = (
        dated_requests.groupBy(*keys, clock.time_bucket_index(clock.MINUTE))
        .count()
        .groupBy(*keys)
        .agg(count("*").alias("active_minutes"), F.max("count").alias("busiest_minute"))
    )
    return request_metrics.join(timing_metrics, keys)


def _surprisal_scores(host_days: DataFrame, metric_names: list[str]) -> list[Column]:
    """Return, per metric, the negative log fraction of host-days in the row's bin or higher."""

    def log_bin(name: str) -> Column:
        return floor(log2(col(name) + 1.0) * _BINS_PER_DOUBLING)

    metric_window = Window.partitionBy("measure")
    tail_count = F.sum("count").over(metric_window.orderBy(desc("step")))
    # A bigint spans 63 doublings, so this collects at most about 500 rows per metric.
    histogram = (
        host_days.select(
            posexplode(array(*map(log_bin, metric_names))).alias("measure", "step")
        )
        .groupBy("measure", "step")
        .count()
        .select("measure", "step", ln(F.sum("count").over(metric_window) / tail_count))
        .collect()
    )
    lookup_tables = [[0.0] * (64 * _BINS_PER_DOUBLING) for _ in metric_names]
    for metric_index, bin_index, surprisal in histogram:
        lookup_tables[metric_index][bin_index] = surprisal
    return [
        constant_array(table, DoubleType())[log_bin(name).cast("int")]
        for name, table in zip(metric_names, lookup_tables)
    ]
