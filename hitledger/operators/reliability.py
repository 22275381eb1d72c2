"""Detect site and endpoint failures. Requests without a time are excluded."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    lag,
    lit,
    row_number,
    stddev_samp,
    struct,
    when,
)

from hitledger.functions import clock
from hitledger.functions import requests as R
from hitledger.operators.ordered import next_value, running_total, with_ordered_scans
from hitledger.operators.series import fill_gaps, with_trailing_windows
from hitledger.sources.scratch import materialize

INCIDENT_SLOT = 10 * clock.MINUTE


def filter_availability_requests(requests: DataFrame) -> DataFrame:
    """Keep requests whose status shows whether the endpoint existed at request time."""
    has_availability_status = R.status_in(R.OK, R.NOT_MODIFIED, R.NOT_FOUND)
    return requests.where(R.has_time() & R.has_endpoint() & has_availability_status)


def working_endpoints(requests: DataFrame) -> DataFrame:
    """Return endpoints that existed at their latest request, with that time as ``last_ok``."""
    return (
        filter_availability_requests(requests)
        .groupBy("endpoint")
        .agg(F.max(struct("time", "request_id", "status")).alias("last"))
        .where(col("last.status") != R.NOT_FOUND)
        .select("endpoint", col("last.time").alias("last_ok"))
    )


def endpoint_availability_periods(requests: DataFrame) -> DataFrame:
    """Return each contiguous present or missing period for endpoints that changed state.

    This is a gaps-and-islands query: the number of earlier requests in the opposite state is
    constant within a run, so it serves as the run ID.
    """
    is_missing = R.is_not_found()
    running_counts = with_ordered_scans(
        filter_availability_requests(requests),
        keys=["endpoint"],
        order=["time", "request_id"],
        seen=running_total(lit(1)),
        missed=running_total(is_missing.cast("int")),
    )
    state = when(is_missing, "missing").otherwise("present")
    run_id = when(is_missing, col("seen") - col("missed")).otherwise(col("missed"))
    runs = running_counts.groupBy(
        "endpoint", state.alias("state"), run_id.alias("run")
    ).agg(F.min("seen").alias("start"), *R.time_span(), R.requests())
    periods = with_ordered_scans(
        materialize(runs),
        keys=["endpoint"],
        order=["start"],
        period_number=running_total(lit(1)),
        next_change=next_value(col("first_time")),
    )
    return periods.where(
        (col("period_number") > 1) | col("next_change").isNotNull()
    ).select(
        "endpoint",
        "period_number",
        "state",
        "first_time",
        "last_time",
        "next_change",
        "requests",
    )


def not_found_spike_hours(
    requests: DataFrame,
    baseline_hours: int = 168,
    num_stddevs: float = 3.0,
    min_count: int = 5,
) -> DataFrame:
    """Compare hourly 404 counts with a trailing baseline and flag spikes."""
    hourly = (
        requests.where(R.has_time())
        .groupBy(clock.time_bucket_index(clock.HOUR).alias("hour"))
        .agg(R.not_found_count())
    )

    def build_baseline_columns(window: WindowSpec) -> dict[str, Column]:
        baseline_window = window.rowsBetween(-baseline_hours, -1)
        return {
            "hours_before": F.count("*").over(baseline_window),
            "baseline_mean": avg("not_found").over(baseline_window),
            "baseline_stddev": stddev_samp("not_found").over(baseline_window),
        }

    count = col("not_found")
    threshold = col("baseline_mean") + num_stddevs * col("baseline_stddev")
    return (
        with_trailing_windows(
            fill_gaps(hourly, "hour"),
            [],
            "hour",
            baseline_hours,
            build_baseline_columns,
        )
        .where(col("hours_before") == baseline_hours)
        .select(
            clock.time_bucket_start(clock.HOUR, "hour").alias("hour_start"),
            "not_found",
            "baseline_mean",
            "baseline_stddev",
            ((count >= min_count) & (count > threshold)).alias("is_spike"),
        )
    )


def server_error_incidents(
    requests: DataFrame, min_errors: int = 2, min_percent: int = 20
) -> DataFrame:
    """Merge adjacent ten-minute slots with high 5xx rates into incidents and count affected hosts."""
    slotted = requests.where(R.has_time()).withColumn(
        "slot", clock.time_bucket_index(INCIDENT_SLOT)
    )
    errors = col("server_errors")
    high_error_slots = (
        slotted.groupBy("slot")
        .agg(R.requests(), R.server_error_count())
        .where((errors >= min_errors) & (errors * 100 >= col("requests") * min_percent))
    )
    # There are at most 144 slots per day regardless of traffic, so a single-partition window
    # and a broadcast are both safe.
    run_window = Window.partitionBy("run")
    incident_cols = {
        "incident_start": clock.time_bucket_start(
            INCIDENT_SLOT, F.min("slot").over(run_window)
        ),
        "incident_end": clock.time_bucket_start(
            INCIDENT_SLOT, F.max("slot").over(run_window) + 1
        ),
        "requests": F.sum("requests").over(run_window),
        "server_errors": F.sum(errors).over(run_window),
    }
    incidents_by_slot = high_error_slots.withColumn(
        "run", col("slot") - row_number().over(Window.orderBy("slot"))
    ).withColumns(incident_cols)
    return (
        slotted.where(R.is_server_error())
        .join(broadcast(incidents_by_slot), "slot")
        .groupBy(*incident_cols)
        .agg(R.distinct_host_count().alias("affected_hosts"))
    )


def logging_gaps(
    requests: DataFrame, threshold_seconds: int = 10 * clock.MINUTE
) -> DataFrame:
    """Find intervals longer than ``threshold_seconds`` with no logged requests.

    Such a gap cannot fit inside a slot of that length, so only the first and last time of each
    slot need to be sorted: at most 144 rows per day by default.
    """
    gap_seconds = clock.to_epoch_seconds("gap_end") - clock.to_epoch_seconds(
        "gap_start"
    )
    return (
        requests.where(R.has_time())
        .groupBy(clock.time_bucket_index(threshold_seconds).alias("slot"))
        .agg(*R.time_span("gap_end", "last"))
        .select(lag("last").over(Window.orderBy("slot")).alias("gap_start"), "gap_end")
        .withColumn("gap_seconds", gap_seconds)
        .where(col("gap_seconds") > threshold_seconds)
    )
