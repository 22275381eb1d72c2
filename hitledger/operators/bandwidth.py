"""Bandwidth usage and cache savings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    try_multiply,
    when,
    zeroifnull,
)

from hitledger.functions import clock, endpoints
from hitledger.functions import requests as R
from hitledger.operators.ordered import (
    last_non_null_before,
    next_value,
    running_total,
    with_ordered_scans,
)
from hitledger.operators.shares import grand_total
from hitledger.sources.scratch import materialize


def content_size_percentiles(
    requests: DataFrame, percents: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of the response size per status.

    Percentiles are derived from a cumulative count over the distinct sizes, because Spark's exact
    ``percentile`` would hold all sizes for a status in the memory of a single task.
    """
    size_counts = materialize(requests.groupBy("status", "content_size").count())
    ranked = with_ordered_scans(
        size_counts, ["status"], ["content_size"], rank=running_total(col("count"))
    )
    totals = size_counts.groupBy("status").agg(F.sum("count").alias("requests"))
    size = col("content_size")
    percentiles = [
        F.min(when(col("rank") * 100 >= col("requests") * percent, size)).alias(
            f"p{percent}"
        )
        for percent in percents
    ]
    # Status codes have three digits, so the totals are small enough to broadcast.
    return (
        ranked.join(broadcast(totals), "status")
        .groupBy("status", "requests")
        .agg(*percentiles, F.max(size).alias("max_size"))
    )


def endpoint_bandwidth_ranking(requests: DataFrame) -> DataFrame:
    """Rank all endpoints by bytes sent, with the running total and its share of all bytes."""
    totals = materialize(
        requests.groupBy("endpoint").agg(R.requests(), R.total_bytes())
    )
    ranked = with_ordered_scans(
        totals.withColumn("largest_first", -col("total_bytes")),
        keys=[],
        order=["largest_first", "endpoint"],
        position=running_total(lit(1)),
        running_bytes=running_total(col("total_bytes").cast("decimal(38, 0)")),
    )
    running_share = try_divide(
        "running_bytes", grand_total(totals, "total_bytes")
    ).alias("running_share")
    running_bytes = (
        least("running_bytes", lit(R.MAX_BYTES)).cast("bigint").alias("running_bytes")
    )
    return ranked.select(
        "endpoint", "position", "requests", "total_bytes", running_bytes, running_share
    )


def not_modified_savings(requests: DataFrame) -> DataFrame:
    """Estimate the bytes saved by 304 responses per date and endpoint.

    Each 304 takes the size of its endpoint's latest full response at or before its timestamp.
    This as-of join is a single ordered scan over both statuses, with 304s last within each second.
    """
    is_full_response = R.status_in(R.OK) & (col("content_size") > 0)
    is_not_modified = R.status_in(R.NOT_MODIFIED)
    responses = requests.where(
        R.has_time() & R.has_endpoint() & (is_full_response | is_not_modified)
    )
    responses_with_savings = with_ordered_scans(
        responses,
        keys=["endpoint"],
        order=["time", "status", "request_id"],
        saved=last_non_null_before(when(is_full_response, col("content_size"))),
    )
    return (
        responses_with_savings.where(is_not_modified)
        .groupBy(clock.log_date(), "endpoint")
        .agg(
            count("*").alias("not_modified"),
            count_if(isnull("saved")).alias("unmatched"),
            R.byte_sum(zeroifnull("saved")).alias("saved_bytes"),
        )
    )


def aborted_downloads(requests: DataFrame) -> DataFrame:
    """Return each download's latest full size, completed and aborted counts, and wasted bytes.

    Servers log the bytes actually sent, so a 200 smaller than the file's full size at that time
    was aborted. Transfers abort at random offsets, so a size is confirmed as the full size when
    two consecutive responses share it. Confirmed sizes are forward-filled, and the first is also
    backfilled. If no size is confirmed, the largest observed size is used.
    """
    size = col("content_size")
    sort_columns = ["time", "host", "content_size"]
    is_started = R.status_in(R.OK) & (col("method") == "GET") & (size > 0)
    # Deduplicate repeated log lines so that they cannot confirm each other's size.
    responses = materialize(
        requests.where(endpoints.is_download() & is_started)
        .groupBy("endpoint", *sort_columns)
        .count()
    )
    adjacent_sizes = {"before": last_non_null_before(size), "after": next_value(size)}
    confirmed_size = when(size.isin(col("before"), col("after")), size).alias(
        "confirmed"
    )
    annotated = materialize(
        with_ordered_scans(
            responses, ["endpoint"], sort_columns, **adjacent_sizes
        ).select("*", confirmed_size)
    )
    first_confirmed_size = min_by(
        "confirmed", when(isnotnull("confirmed"), struct(*sort_columns))
    )
    initial_sizes = annotated.groupBy("endpoint").agg(
        coalesce(first_confirmed_size, F.max(size))
    )

    full_size = coalesce("confirmed", "in_force", "initial")
    aborted_count = when(size < full_size, col("count")).otherwise(0)
    wasted_bytes = coalesce(try_multiply(aborted_count, size), lit(R.MAX_BYTES))
    return (
        with_ordered_scans(
            annotated,
            ["endpoint"],
            sort_columns,
            in_force=last_non_null_before(col("confirmed")),
        )
        .join(materialize(initial_sizes.toDF("endpoint", "initial")), "endpoint")
        .groupBy("endpoint")
        .agg(
            max_by(full_size, struct(*sort_columns)).alias("full_size"),
            F.sum(col("count") - aborted_count).alias("completed"),
            F.sum(aborted_count).alias("aborted"),
            R.byte_sum(wasted_bytes).alias("wasted_bytes"),
        )
    )
