"""Standard error reports, mainly for 404s. All functions expect cleaned requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    dayofmonth,
    hour,
    inline,
    lit,
    struct,
    when,
)

from hitledger.functions import requests as R
from hitledger.operators.ranking import top_k_per_group, most_frequent

# Up to 31 days of the month plus null; this also covers the hours of a day.
_MAX_TIME_BUCKETS = 32


def non_200_requests(requests: DataFrame) -> DataFrame:
    """Return the requests with a status other than 200."""
    return requests.where(R.is_error())


def not_found_requests(requests: DataFrame) -> DataFrame:
    """Return the requests with status 404."""
    return requests.where(R.is_not_found())


def top_error_endpoints(requests: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` endpoints with the most non-200 responses."""
    return most_frequent(non_200_requests(requests), "endpoint", k)


def not_found_count(requests: DataFrame) -> DataFrame:
    """Return a single row with the total number of 404s."""
    return not_found_requests(requests).agg(count("*").alias("total_404"))


def top_not_found_endpoints(requests: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` endpoints with the most 404s."""
    return most_frequent(not_found_requests(requests), "endpoint", k)


def top_not_found_hosts(requests: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` hosts with the most 404s."""
    return most_frequent(not_found_requests(requests), "host", k)


def top_not_found_days(requests: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` days of the month with the most 404s."""
    return most_frequent(_select_not_found_keys(requests), "day", k)


def not_found_by_day(requests: DataFrame) -> DataFrame:
    """Count 404s per day of the month, sorted by day. Days with no 404s are omitted."""
    return _select_not_found_keys(requests).groupBy("day").count().orderBy("day")


def not_found_by_hour(requests: DataFrame) -> DataFrame:
    """Count 404s per hour of the day, sorted by hour. Hours with no 404s are omitted."""
    return _select_not_found_keys(requests).groupBy("hour").count().orderBy("hour")


def not_found_report(requests: DataFrame, k: int = 20, top_days: int = 3) -> DataFrame:
    """Compute all six 404 reports in a single pass, as ``(section, position, item, count)``.

    Every 404 is counted once in each section, under either a string key or a numeric key.
    """
    null_string = lit(None).cast("string")
    null_int = lit(None).cast("int")
    section_keys = {
        "total": (lit("all"), null_int),
        "top_endpoints": (col("endpoint"), null_int),
        "top_hosts": (col("host"), null_int),
        "top_days": (null_string, col("day")),
        "by_day": (null_string, col("day")),
        "by_hour": (null_string, col("hour")),
    }
    entries = [
        struct(lit(name).alias("section"), text.alias("text"), number.alias("number"))
        for name, (text, number) in section_keys.items()
    ]
    exploded = _select_not_found_keys(requests).select(
        inline(array(*entries)), lit(1).alias("count")
    )
    zero_total = requests.sparkSession.sql(
        "SELECT 'total', 'all', CAST(NULL AS INT), 0"
    )
    counts = (
        exploded.union(zero_total)
        .groupBy("section", "text", "number")
        .agg(*R.sums("count"))
    )

    section = col("section")
    is_top_k = section.startswith("top_")
    sort_columns = [when(is_top_k, col("count")).desc(), "number", "text"]
    row_limit = (
        when(section == "top_days", top_days)
        .when(is_top_k, k)
        .otherwise(_MAX_TIME_BUCKETS)
    )
    item = coalesce("text", col("number").cast("string"))
    return (
        top_k_per_group(counts, ["section"], sort_columns, max(k, _MAX_TIME_BUCKETS))
        .where(col("position") <= row_limit)
        .select("section", "position", item.alias("item"), "count")
    )


def endpoint_error_rates(requests: DataFrame) -> DataFrame:
    """Return each endpoint's response counts by status class and its 4xx/5xx failure rate."""
    status_classes = (2, 3, 4, 5)
    class_counts = [
        count_if(R.status_class() == digit).alias(f"n_{digit}xx")
        for digit in status_classes
    ]
    return (
        requests.groupBy("endpoint")
        .agg(
            R.requests(),
            *class_counts,
            count_if(~R.status_class().isin(*status_classes)).alias("n_other"),
        )
        .withColumn("failure_rate", (col("n_4xx") + col("n_5xx")) / col("requests"))
    )


def _select_not_found_keys(requests: DataFrame) -> DataFrame:
    return not_found_requests(requests).select(
        "endpoint", "host", dayofmonth("time").alias("day"), hour("time").alias("hour")
    )
