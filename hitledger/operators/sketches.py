"""Approximate aggregations using bounded-size sketches, for when exact ones are too expensive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    trunc,
    xxhash64,
)

from hitledger.functions import clock
from hitledger.functions import requests as R

# HyperLogLog sketches of 2^14 and 2^12 registers have standard errors of 0.8% and 1.6%.
DAILY_SKETCH_LG_K = 14
ENDPOINT_SKETCH_LG_K = 12


def daily_host_sketches(requests: DataFrame) -> DataFrame:
    """Return the request count and a mergeable HyperLogLog ``sketch`` of hosts for each date."""
    by_date = requests.where(R.has_time()).groupBy(clock.log_date())
    return by_date.agg(R.requests(), _host_sketch(DAILY_SKETCH_LG_K).alias("sketch"))


def unique_hosts_from_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up ``daily_host_sketches`` to requests and estimated hosts per day, week and month."""
    periods = create_map(
        lit("day"),
        "log_date",
        lit("week"),
        trunc("log_date", "week"),
        lit("month"),
        trunc("log_date", "month"),
    )
    approx_hosts = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        sketches.select(
            explode(periods).alias("grain", "period_start"), "requests", "sketch"
        )
        .groupBy("grain", "period_start")
        .agg(*R.sums("requests"), approx_hosts.alias("approx_hosts"))
    )


def approx_endpoint_audience(requests: DataFrame) -> DataFrame:
    """Return the request count and approximate distinct host count for each endpoint."""
    estimate = hll_sketch_estimate(_host_sketch(ENDPOINT_SKETCH_LG_K))
    approx_hosts = least(estimate, count("*")).alias("approx_hosts")
    return requests.groupBy("endpoint").agg(R.requests(), approx_hosts)


def approx_size_quantiles(
    requests: DataFrame,
    percentiles: tuple[int, ...] = (50, 90, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate daily response size percentiles, with relative rank error at most 1 / ``accuracy``."""
    sizes = percentile_approx(
        "content_size", [percent / 100 for percent in percentiles], accuracy
    )
    columns = [
        col("sizes")[index].alias(f"p{percent}")
        for index, percent in enumerate(percentiles)
    ]
    return (
        requests.groupBy(clock.log_date())
        .agg(R.requests(), sizes.alias("sizes"))
        .select("log_date", "requests", *columns)
    )


def approx_heavy_hitters(requests: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find hosts and endpoints with at least ``min_share`` of all requests in a single pass.

    A frequent-items sketch tracking m items has an error of at most 3.5 / m of all requests.
    m is chosen to limit that error to 5% of ``min_share``, and the reporting cutoff is 90% of
    ``min_share`` to avoid false negatives.
    """
    cutoff = 0.9 * min_share
    k = int(1 / cutoff) + 1
    max_tracked = int(70 / min_share)
    top_k_aggs = [
        call_function("approx_top_k", col(name), lit(k), lit(max_tracked)).alias(name)
        for name in ("host", "endpoint")
    ]
    return (
        requests.agg(count("*").alias("total_requests"), *top_k_aggs)
        .unpivot("total_requests", None, "kind", "leaders")
        .select(
            "kind", inline("leaders").alias("item", "approx_requests"), "total_requests"
        )
        .where(col("approx_requests") >= cutoff * col("total_requests"))
    )


def _host_sketch(lg_k: int) -> Column:
    # Hash hosts first because the sketch skips empty strings, and '' counts as a host.
    return hll_sketch_agg(xxhash64("host"), lg_k)
