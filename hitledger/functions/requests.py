"""Request predicates and aggregate expressions shared across reports.

Each aggregate is aliased to the output column name used in the reports.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    try_sum,
    when,
)

OK = 200
PARTIAL_CONTENT = 206
NOT_MODIFIED = 304
NOT_FOUND = 404

MAX_BYTES = 2**63 - 1


def has_status() -> Column:
    return col("status").isNotNull()


def has_time() -> Column:
    return col("time").isNotNull()


def has_host() -> Column:
    return col("host") != ""


def has_endpoint() -> Column:
    return col("endpoint") != ""


def status_in(*statuses: int) -> Column:
    return col("status").isin(*statuses)


def status_class() -> Column:
    """Return the first digit of the HTTP status code."""
    return floor(col("status") / 100).cast("int").alias("status_class")


def is_error() -> Column:
    """Match any status other than 200, including redirects and cache hits."""
    return col("status") != OK


def is_not_found() -> Column:
    return col("status") == NOT_FOUND


def is_server_error() -> Column:
    return col("status").between(500, 599)


def requests() -> Column:
    return count("*").alias("requests")


def distinct_host_count() -> Column:
    return count_distinct("host").alias("hosts")


def error_count() -> Column:
    return count_if(is_error()).alias("errors")


def not_found_count() -> Column:
    return count_if(is_not_found()).alias("not_found")


def server_error_count() -> Column:
    return count_if(is_server_error()).alias("server_errors")


def byte_sum(sizes: Column | str) -> Column:
    """Sum byte counts, saturating at ``MAX_BYTES``; a saturated result is a lower bound.

    An outlier therefore cannot fail a job with an overflow, and partial sums can be re-aggregated.
    """
    return coalesce(try_sum(sizes), when(count(sizes) > 0, MAX_BYTES))


def total_bytes() -> Column:
    return byte_sum("content_size").alias("total_bytes")


def time_span(
    min_alias: str = "first_time", max_alias: str = "last_time"
) -> list[Column]:
    """Return aggregates for the earliest and latest request times."""
    return [F.min("time").alias(min_alias), F.max("time").alias(max_alias)]


def sums(*columns: str) -> list[Column]:
    """Sum pre-aggregated columns, preserving their names."""
    return [
        (byte_sum if name == "total_bytes" else F.sum)(name).alias(name)
        for name in columns
    ]
