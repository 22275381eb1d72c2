"""Traffic metrics by calendar period. Requests without a time are excluded."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    ceil,
    col,
    count,
    date_from_unix_date,
    dayofmonth,
    desc,
    explode,
    floor,
    hour,
    lag,
    last_day,
    lit,
    row_number,
    sequence,
    try_divide,
    unix_date,
    when,
)

from hitledger.functions import clock
from hitledger.functions import requests as R
from hitledger.operators.ranking import top_k_per_group, arg_max
from hitledger.operators.series import (
    fill_gaps,
    build_period_spine,
    with_trailing_windows,
)
from hitledger.sources.scratch import materialize

BILLING_SLOT = 5 * clock.MINUTE


def calendar_daily_traffic(requests: DataFrame) -> DataFrame:
    """Return gap-filled daily traffic with a seven-day moving average and week-over-week change."""
    daily = (
        requests.where(R.has_time())
        .groupBy(unix_date(clock.log_date()).alias("day"))
        .agg(
            R.requests(),
            R.distinct_host_count(),
            R.error_count(),
            R.not_found_count(),
            R.total_bytes(),
        )
    )

    def build_trend_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "avg_requests_7d": avg("requests").over(window.rowsBetween(-6, 0)),
            "week_change": col("requests") - lag("requests", 7).over(window),
        }

    series = with_trailing_windows(
        fill_gaps(daily, "day"), [], "day", 7, build_trend_columns
    )
    return series.select(date_from_unix_date("day").alias("log_date"), "*").drop("day")


def weekday_hour_profile(requests: DataFrame) -> DataFrame:
    """Return average requests and 404s for each hour of the week; weekday 1 is Monday.

    Averages cover every date in the log's date range, so dates with no traffic count as zero.
    """
    dated = requests.where(R.has_time()).withColumn("day", unix_date(clock.log_date()))
    weekday = (F.weekday(date_from_unix_date("day")) + 1).alias("weekday")
    hourly_counts = dated.groupBy(weekday, hour("time").alias("hour")).agg(
        R.requests(), R.not_found_count()
    )
    weekday_hour_spine = (
        build_period_spine(dated, "day")
        .groupBy(weekday)
        .agg(count("*").alias("n_dates"))
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
    )
    return (
        weekday_hour_spine.join(hourly_counts, ["weekday", "hour"], "left")
        .fillna(0)
        .withColumn("avg_requests", col("requests") / col("n_dates"))
        .withColumn("avg_not_found", col("not_found") / col("n_dates"))
        .drop("not_found")
    )


def server_load_by_utc_hour(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Return each server's load per UTC hour and its share of that hour's requests.

    ``requests`` must come from ``parsing.timed_requests`` and have a ``file_id``. It is aggregated
    by file and hour before joining ``files`` for server names, so a large file cannot skew the join.
    """
    utc_slot = floor((clock.to_epoch_seconds() - col("utc_offset")) / clock.HOUR)
    hour_total = F.sum("requests").over(Window.partitionBy("utc_hour"))
    return (
        requests.groupBy(utc_slot.alias("slot"), "file_id")
        .agg(R.requests(), R.server_error_count(), R.total_bytes())
        .join(files.select("file_id", "server_name"), "file_id", "left")
        .groupBy(
            clock.time_bucket_start(clock.HOUR, "slot").alias("utc_hour"), "server_name"
        )
        .agg(*R.sums("requests", "server_errors", "total_bytes"))
        .withColumn("load_share", col("requests") / hour_total)
    )


def monthly_peak_load(requests: DataFrame) -> DataFrame:
    """Return each month's busiest second and its maximum and p95 bytes per five-minute slot."""
    slots = (
        requests.where(R.has_time())
        .groupBy("time")
        .agg(R.requests(), R.total_bytes())
        .groupBy(clock.log_month(), clock.time_bucket_index(BILLING_SLOT).alias("slot"))
        .agg(
            arg_max("time", "requests").alias("time"),
            F.max("requests").alias("requests"),
            *R.sums("total_bytes"),
        )
    )
    # Slots with no traffic have no row but would sort first, so find p95 by descending rank.
    slots_in_month = dayofmonth(last_day("log_month")) * (clock.DAY // BILLING_SLOT)
    desc_rank = row_number().over(
        Window.partitionBy("log_month").orderBy(desc("total_bytes"))
    )
    is_p95 = slots_in_month - desc_rank + 1 == ceil(slots_in_month * 95 / 100)
    return (
        slots.withColumn("p95", when(is_p95, col("total_bytes")).otherwise(0))
        .groupBy("log_month")
        .agg(
            arg_max("time", "requests").alias("peak_second"),
            F.max("requests").alias("peak_requests"),
            F.max("total_bytes").alias("max_slot_bytes"),
            F.max("p95").alias("p95_slot_bytes"),
        )
    )


def daily_top_endpoints(requests: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most requested endpoints per date, with their share of its requests."""
    dated = requests.where(R.has_time()).select(clock.log_date(), "endpoint")
    counts = dated.groupBy("log_date", "endpoint").agg(R.requests())
    top_endpoints = top_k_per_group(
        counts, ["log_date"], [desc("requests"), "endpoint"], k
    )
    day_share = (col("requests") / col("count")).alias("day_share")
    return top_endpoints.join(dated.groupBy("log_date").count(), "log_date").select(
        "log_date", "position", "endpoint", "requests", day_share
    )


def monthly_endpoint_change(requests: DataFrame) -> DataFrame:
    """Compare each endpoint's monthly request count with the previous calendar month.

    An endpoint that lost all its traffic has a row with ``growth`` -1, unless nothing at all
    was logged in that month.
    """
    counts = materialize(
        requests.where(R.has_time())
        .groupBy(clock.log_month(), "endpoint")
        .agg(R.requests())
    )
    previous_counts = counts.select(
        add_months("log_month", 1).alias("log_month"),
        "endpoint",
        col("requests").alias("previous_requests"),
    )
    logged_months = counts.select("log_month").distinct()
    change = col("requests") - col("previous_requests")
    return (
        counts.unionByName(previous_counts, allowMissingColumns=True)
        # Safe to broadcast: there is at most one row per calendar month.
        .join(broadcast(logged_months), "log_month", "left_semi")
        .groupBy("log_month", "endpoint")
        .agg(*R.sums("requests", "previous_requests"))
        .fillna(0)
        .withColumn("growth", try_divide(change, "previous_requests"))
    )
