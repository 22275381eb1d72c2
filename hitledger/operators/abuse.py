"""Detect hosts that scan the site, exceed rate limits or poll periodically."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from hitledger.functions import clock
from hitledger.functions import requests as R
from hitledger.graphs.grouping import connected_components
from hitledger.operators.audience import filter_attributable
from hitledger.operators.ordered import last_non_null_before, with_ordered_scans
from hitledger.operators.ranking import arg_max
from hitledger.operators.series import with_trailing_windows
from hitledger.sources.scratch import materialize

MIN_MISSING_ENDPOINTS = 5


def probing_hosts(
    requests: DataFrame, min_endpoints: int = MIN_MISSING_ENDPOINTS
) -> DataFrame:
    """Find host-date pairs with at least 50% 404s, on ``min_endpoints`` or more endpoints."""
    is_not_found = col("missing").isNotNull()
    return (
        filter_attributable(requests)
        .groupBy("host", clock.log_date(), _missing_endpoint())
        .agg(R.requests(), R.not_found_count(), *R.time_span())
        .groupBy("host", "log_date")
        .agg(
            *_probing_aggregates(),
            F.min(when(is_not_found, col("first_time"))).alias("first_time"),
            F.max(when(is_not_found, col("last_time"))).alias("last_time"),
        )
        .where(_is_probing(min_endpoints))
    )


def probing_host_groups(
    requests: DataFrame, min_endpoints: int = MIN_MISSING_ENDPOINTS
) -> DataFrame:
    """Group scanners into campaigns based on the missing endpoints they have in common.

    The graph is bipartite, linking scanners to endpoints rather than to each other, so an
    endpoint probed by every scanner adds one edge per scanner instead of one per pair.
    """
    request_counts = materialize(
        requests.where(R.has_host() & R.has_endpoint())
        .groupBy("host", _missing_endpoint())
        .agg(R.requests(), R.not_found_count())
    )
    scanners = (
        request_counts.groupBy("host")
        .agg(*_probing_aggregates())
        .where(_is_probing(min_endpoints))
    )
    edges = (
        request_counts.where(col("missing").isNotNull())
        .join(materialize(scanners), "host", "left_semi")
        .selectExpr("'h' || host AS src", "'e' || missing AS dst", "1 AS weight")
    )
    members = connected_components(edges).selectExpr(
        "group", "if(startswith(node, 'h'), substr(node, 2), NULL) AS host"
    )
    campaigns = members.groupBy("group").agg(
        F.min("host").alias("group_host"),
        count("host").alias("group_size"),
        count_if(isnull("host")).alias("group_endpoints"),
    )
    return (
        members.where(isnotnull("host"))
        .join(materialize(campaigns), "group")
        .drop("group")
    )


def host_peak_rates(
    requests: DataFrame, window_seconds: int = clock.MINUTE, rate_limit: int = 20
) -> DataFrame:
    """Return each host's peak load and the number of its requests that exceed ``rate_limit``.

    A request's load is the number of requests from the same host in the trailing window of
    ``window_seconds``, including the request's own second.
    """
    per_second = (
        filter_attributable(requests)
        .groupBy("host", clock.to_epoch_seconds().alias("second"))
        .agg(R.requests())
    )

    def rolling_load(window: WindowSpec) -> dict[str, Column]:
        return {
            "load": F.sum("requests").over(window.rangeBetween(1 - window_seconds, 0))
        }

    over_limit = when(col("load") > rate_limit, col("requests")).otherwise(0)
    return (
        with_trailing_windows(
            per_second, ["host"], "second", window_seconds - 1, rolling_load
        )
        .groupBy("host")
        .agg(
            *R.sums("requests"),
            F.max("load").alias("peak_load"),
            clock.from_epoch_seconds(arg_max("second", "load")).alias("peak_time"),
            F.sum(over_limit).alias("over_limit"),
        )
    )


def periodic_pollers(
    requests: DataFrame, min_intervals: int = 20, tolerance_percent: int = 10
) -> DataFrame:
    """Find hosts that request an endpoint at regular intervals, such as uptime monitors.

    ``period_seconds`` is the lower median of the non-zero intervals between requests. A poller
    matches it, within the tolerance, in at least ``min_intervals`` and at least half of all its
    intervals. A year fits at most 8,000 distinct intervals, which bounds each window partition.
    """
    keys = ["host", "endpoint"]
    interval = col("seconds")
    period = col("period_seconds")
    events = filter_attributable(requests).withColumn(
        "second", clock.to_epoch_seconds()
    )
    window = Window.partitionBy(*keys)
    nonzero_count = F.sum(when(interval > 0, col("count")))
    reaches_median = nonzero_count.over(
        window.orderBy(interval)
    ) * 2 >= nonzero_count.over(window)
    is_on_schedule = F.abs(interval - period) * 100 <= period * tolerance_percent
    return (
        with_ordered_scans(
            events,
            keys,
            ["second", "request_id"],
            previous=last_non_null_before(col("second")),
        )
        .where(isnotnull("previous"))
        .groupBy(*keys, (col("second") - col("previous")).alias("seconds"))
        .count()
        .withColumn("past_middle", reaches_median)
        .withColumn(
            "period_seconds", F.min(when(col("past_middle"), interval)).over(window)
        )
        .groupBy(*keys, period)
        .agg(
            F.sum(when(is_on_schedule, col("count"))).alias("on_schedule"),
            F.sum("count").alias("intervals"),
        )
        .where(col("on_schedule") >= greatest(lit(min_intervals), col("intervals") / 2))
    )


def _missing_endpoint() -> Column:
    return when(R.is_not_found(), col("endpoint")).alias("missing")


def _probing_aggregates() -> list[Column]:
    return [
        *R.sums("requests", "not_found"),
        count("missing").alias("missing_endpoints"),
    ]


def _is_probing(min_endpoints: int) -> Column:
    has_high_404_rate = col("not_found") * 2 >= col("requests")
    return has_high_404_rate & (col("missing_endpoints") >= min_endpoints)
