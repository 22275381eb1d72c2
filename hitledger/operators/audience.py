"""Host activity and retention metrics.

Window functions run over a host's active dates or weeks rather than its requests. Partition
size is therefore bounded by the date range, even for a proxy that sends a third of the traffic.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    datediff,
    explode,
    lead,
    least,
    lit,
    pmod,
    sequence,
    trunc,
    unix_date,
    when,
    xxhash64,
)

from hitledger.functions import clock
from hitledger.functions import requests as R
from hitledger.operators.ranking import arg_max
from hitledger.operators.series import build_period_spine

_NUM_SAMPLING_BUCKETS = 1_000_000


def filter_attributable(requests: DataFrame) -> DataFrame:
    """Return the requests that have both a host and a timestamp."""
    return requests.where(R.has_host() & R.has_time())


def host_profiles(requests: DataFrame) -> DataFrame:
    """Summarize each host's traffic, errors, most requested endpoint and active dates."""
    usage = (
        requests.groupBy("host", "endpoint")
        .agg(R.requests(), R.error_count(), R.not_found_count(), R.total_bytes())
        .groupBy("host")
        .agg(
            *R.sums("requests"),
            count("*").alias("endpoints"),
            *R.sums("errors", "not_found", "total_bytes"),
            arg_max("endpoint", "requests").alias("top_endpoint"),
        )
    )
    activity = requests.groupBy("host").agg(
        *R.time_span("first_seen", "last_seen"),
        count_distinct(clock.log_date()).alias("active_dates"),
    )
    return usage.join(activity, "host")


def new_and_returning_hosts(requests: DataFrame) -> DataFrame:
    """Count hosts and requests per date, split into new (first seen that date) and returning."""
    is_new = col("is_new")
    first_date = F.min("log_date").over(Window.partitionBy("host"))
    return (
        filter_attributable(requests)
        .groupBy("host", clock.log_date())
        .count()
        .withColumn("is_new", col("log_date") == first_date)
        .groupBy("log_date")
        .agg(
            count_if(is_new).alias("new_hosts"),
            count_if(~is_new).alias("returning_hosts"),
            F.sum(when(is_new, col("count")).otherwise(0)).alias("new_requests"),
            F.sum(when(~is_new, col("count")).otherwise(0)).alias("returning_requests"),
        )
    )


def weekly_host_retention(requests: DataFrame) -> DataFrame:
    """Compute weekly retention for each cohort of hosts first seen in the same week."""
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    cohort_size = F.max("active_hosts").over(Window.partitionBy("cohort_week"))
    return (
        filter_attributable(requests)
        .select("host", trunc(clock.log_date(), "week").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("host")))
        .groupBy("cohort_week", weeks_later)
        .agg(count("*").alias("active_hosts"))
        .select(
            "cohort_week",
            "weeks_later",
            cohort_size.alias("cohort_hosts"),
            "active_hosts",
        )
        .withColumn("retention", col("active_hosts") / col("cohort_hosts"))
    )


def rolling_unique_hosts(
    requests: DataFrame, window_days: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Return exact distinct host counts per date for each trailing window in ``window_days``.

    A window counts each host once, by its most recent active day, which applies until the host's
    next active day. Hosts can therefore be pre-aggregated by day and gap length before the
    explode, which avoids replicating each host into all thirty windows that contain it.
    """
    max_window_days = lit(max(window_days))
    host_days = filter_attributable(requests).select(
        "host", unix_date(clock.log_date()).alias("day")
    )
    gap_days = lead("day").over(Window.partitionBy("host").orderBy("day")) - col("day")
    age = col("age")
    counts = (
        host_days.distinct()
        .withColumn("stretch", least(gap_days, max_window_days))
        .groupBy("day", "stretch")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("stretch") - 1)))
        .groupBy((col("day") + age).alias("day"))
        .agg(
            *(
                F.sum(when(age < n, col("count"))).alias(f"hosts_{n}d")
                for n in window_days
            )
        )
    )
    series = build_period_spine(host_days, "day").join(counts, "day", "left").fillna(0)
    return series.select(date_from_unix_date("day").alias("log_date"), "*").drop("day")


def sample_hosts(requests: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Sample a fraction of hosts, keeping all their requests so that sessions stay intact.

    Sampling depends only on a hash of the host, so it is stable across reruns and new data.
    A larger fraction yields a superset of the hosts in a smaller one.
    """
    bucket = pmod(xxhash64("host"), lit(_NUM_SAMPLING_BUCKETS))
    return requests.where(R.has_host() & (bucket < fraction * _NUM_SAMPLING_BUCKETS))
