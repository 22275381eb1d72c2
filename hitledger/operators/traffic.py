"""Standard traffic reports by content size, status, host, endpoint and day.

All functions take cleaned requests. Unparseable fields are ``''``, which is counted as a regular
host or endpoint so that frequent parse failures show up in reports. *Day* is the day of the month,
so different months are grouped together. Use ``hitledger.operators.timeline`` for calendar dates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    dayofmonth,
    desc,
    ln,
    row_number,
    stddev_samp,
    try_divide,
)

from hitledger.operators.ranking import most_frequent


def content_size_stats(requests: DataFrame) -> DataFrame:
    """Return one row with the min, max, mean, sample stddev and count of response sizes."""
    agg_funcs = {
        "min": F.min,
        "max": F.max,
        "mean": avg,
        "std": stddev_samp,
        "count": count,
    }
    return requests.agg(
        *(
            func("content_size").alias(f"{name}_content_size")
            for name, func in agg_funcs.items()
        )
    )


def describe_content_size(requests: DataFrame) -> DataFrame:
    """Unpivot ``content_size_stats`` into five rows: count, mean, stddev, min and max."""
    stats = content_size_stats(requests).toDF("min", "max", "mean", "stddev", "count")
    return stats.unpivot(
        [], ["count", "mean", "stddev", "min", "max"], "summary", "content_size"
    )


def status_frequency(requests: DataFrame) -> DataFrame:
    """Count requests per status code, ordered by status."""
    return requests.groupBy("status").count().orderBy("status")


def distinct_status_count(requests: DataFrame) -> DataFrame:
    """Return one row with the number of distinct status codes."""
    return requests.agg(count_distinct("status").alias("distinct_statuses"))


def status_log_frequency(requests: DataFrame) -> DataFrame:
    """Return ``status_frequency`` with each count's natural log, to keep rare statuses visible."""
    return _count_by_status(requests).orderBy("status")


def status_ranking(requests: DataFrame) -> DataFrame:
    """Return ``status_log_frequency`` ordered by descending count."""
    return _count_by_status(requests).orderBy(desc("count"), "status")


def status_code_report(requests: DataFrame) -> DataFrame:
    """Return the count, log count and rank per status, plus the number of distinct statuses."""
    # Status codes have three digits, so these unpartitioned windows hold at most 1,000 rows.
    rank_window = Window.orderBy(desc("count"), "status")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        _count_by_status(requests)
        .withColumn("count_rank", row_number().over(rank_window))
        .withColumn("distinct_statuses", count("*").over(full_window))
        .orderBy("status")
    )


def top_hosts(requests: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` hosts by request count."""
    return most_frequent(requests, "host", k)


def top_endpoints(requests: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` endpoints by request count."""
    return most_frequent(requests, "endpoint", k)


def unique_hosts(requests: DataFrame) -> DataFrame:
    """Return one row with the exact number of distinct hosts."""
    return requests.agg(count_distinct("host").alias("unique_hosts"))


def host_days(requests: DataFrame) -> DataFrame:
    """Select the host and day of each request; ``day`` is null when ``time`` is null."""
    return requests.select("host", dayofmonth("time").alias("day"))


def distinct_host_days(requests: DataFrame) -> DataFrame:
    """Return the distinct (host, day) pairs."""
    return host_days(requests).distinct()


def daily_unique_hosts(requests: DataFrame) -> DataFrame:
    """Return the exact number of distinct hosts per day, ordered by day."""
    host_count = count_distinct("host").alias("total_hosts")
    return host_days(requests).groupBy("day").agg(host_count).orderBy("day")


def daily_requests(requests: DataFrame) -> DataFrame:
    """Count requests per day, ordered by day."""
    return (
        host_days(requests)
        .groupBy("day")
        .agg(count("*").alias("total_reqs"))
        .orderBy("day")
    )


def daily_requests_per_host(requests: DataFrame) -> DataFrame:
    """Compute daily requests, distinct hosts and requests per host, excluding null event times."""
    # Count non-null days rather than rows so the null group can be dropped after aggregation.
    # A filter on day would be pushed down into the parser and parse each timestamp again.
    return (
        host_days(requests)
        .groupBy("day")
        .agg(
            count("day").alias("total_reqs"),
            count_distinct("host").alias("total_hosts"),
        )
        .where(col("total_reqs") > 0)
        .withColumn("avg_reqs", try_divide("total_reqs", "total_hosts"))
        .orderBy("day")
    )


def _count_by_status(requests: DataFrame) -> DataFrame:
    return requests.groupBy("status").count().withColumn("log_count", ln("count"))
