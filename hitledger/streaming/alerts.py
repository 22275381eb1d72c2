"""Streaming alerts for 404s and server errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    explode,
    least,
    max_by,
    struct,
    window,
)

from hitledger.functions import clock
from hitledger.functions import requests as R
from hitledger.operators.parsing import requests_with_status, timed_requests
from hitledger.operators.reliability import working_endpoints
from hitledger.sources.store import Snapshot, Store, Table
from hitledger.streaming.feed import (
    MAX_SHIPPING_LAG,
    Feed,
    is_on_time,
    to_wall_clock_time,
)
from hitledger.streaming.job import FeedJob


class NotFoundAlerts(FeedJob):
    """Alerts when a host's on-time 404s reach ``THRESHOLD`` in a sliding ten-minute window.

    An alert is written to ``OPEN`` as soon as its window reaches the threshold, and further 404s
    update that row. Once no more can arrive, it is appended to ``CLOSED`` exactly once.
    """

    CLOSED = Table(
        "closed_alerts",
        "window_start timestamp_ntz, host string, not_found bigint, "
        "first_time timestamp_ntz, last_time timestamp_ntz",
    )
    OPEN = Table("open_alerts", CLOSED.schema)
    THRESHOLD = 5
    WIDTH = 10 * clock.MINUTE

    expects_order = True

    def timed_messages(self, messages: DataFrame) -> DataFrame:
        not_found = requests_with_status(
            messages.withColumn("line", col("value")), R.NOT_FOUND
        )
        return not_found.where(is_on_time() & R.has_host()).withColumnRenamed(
            "line", "value"
        )

    def changes(self, messages: DataFrame) -> DataFrame:
        not_found = self.timed_messages(messages).select(
            "message_id", "host", "status", "time"
        )
        return (
            self.feed.once_by_request_time(not_found)
            .groupBy(window("event_time", f"{self.WIDTH} seconds", "5 minutes"), "host")
            .agg(R.not_found_count(), *R.time_span())
            .where(col("not_found") >= self.THRESHOLD)
            .withColumn("window_start", to_wall_clock_time("window.start"))
            .select(*self.OPEN.columns)
        )

    def apply(self, tables: Snapshot, batch: DataFrame) -> None:
        # An on-time request is shipped at most MAX_SHIPPING_LAG before its request time.
        min_shipped_at = clock.from_epoch_seconds(
            clock.to_epoch_seconds("last_time") - MAX_SHIPPING_LAG
        ).alias("shipped_at")
        cutoff_seconds = self.feed.earliest_second_after(batch.select(min_shipped_at))
        unchanged = tables.read(self.OPEN).join(
            batch, ["window_start", "host"], "left_anti"
        )
        is_closed = (
            clock.to_epoch_seconds("window_start") + self.WIDTH <= cutoff_seconds
        )
        tables.drop(self.OPEN)
        tables.split(unchanged.unionByName(batch), is_closed, self.CLOSED, self.OPEN)

    def result(self) -> DataFrame:
        tables = self.store.snapshot()
        alerts = tables.read(self.CLOSED).unionByName(tables.read(self.OPEN))
        # A message that violates max_disorder but is ahead of the watermark can reopen an alert.
        return _latest_counts(alerts, "window_start", "host")


class NewlyBrokenEndpoints(FeedJob):
    """Tracks endpoints that were working at the end of ``history`` and return 404s in the feed.

    Each batch appends updated aggregates for the endpoints it affects. The result contains only
    the latest row for each endpoint.
    """

    WORKING = Table("working_endpoints", "endpoint string, last_ok timestamp_ntz")
    BROKEN = Table(
        "broken_endpoints",
        f"{WORKING.schema}, not_found bigint, "
        "first_shipped timestamp_ntz, last_shipped timestamp_ntz",
    )

    def __init__(self, feed: Feed, store: Store, history: DataFrame) -> None:
        super().__init__(feed, store)
        self.history = history

    def changes(self, messages: DataFrame) -> DataFrame:
        return (
            self.feed.once(requests_with_status(messages, R.NOT_FOUND))
            .groupBy("endpoint")
            .agg(
                R.not_found_count(),
                F.min("shipped_at").alias("first_shipped"),
                F.max("shipped_at").alias("last_shipped"),
            )
        )

    def apply(self, tables: Snapshot, batch: DataFrame) -> None:
        # Aggregate the history once. A stream-static join would rescan it for every batch.
        if tables.claim(self.WORKING.name):
            tables.replace(self.WORKING, working_endpoints(self.history))
        tables.append(self.BROKEN, tables.read(self.WORKING).join(batch, "endpoint"))

    def result(self) -> DataFrame:
        return _latest_counts(self.store.read(self.BROKEN), "endpoint")


class ErrorRecovery(FeedJob):
    """Matches each on-time 5xx with the host's first successful retry within five minutes.

    A stream-stream join would pair every failure with every retry. Instead, each failure is
    joined to a single set of distinct nearby success timestamps for its host and endpoint.
    It stays in ``PENDING`` while a retry can still arrive, and then moves to ``SETTLED``.
    """

    SETTLED = Table(
        "settled_failures",
        "message_id bigint, host string, endpoint string, status int, "
        "failed_at timestamp_ntz, recovered_at timestamp_ntz",
    )
    PENDING = Table("pending_failures", SETTLED.schema)
    RECENT_SUCCESSES = Table(
        "recent_successes", "host string, endpoint string, time timestamp_ntz"
    )
    PATIENCE = 5 * clock.MINUTE

    output_mode = "append"
    expects_order = True

    def changes(self, messages: DataFrame) -> DataFrame:
        is_eligible = (
            is_on_time()
            & R.has_host()
            & R.has_endpoint()
            & R.status_class().isin(2, 3, 5)
        )
        requests = self.feed.once(timed_requests(messages).where(is_eligible))
        return requests.select(
            "message_id", "shipped_at", "host", "endpoint", "status", "time"
        )

    def apply(self, tables: Snapshot, batch: DataFrame) -> None:
        cutoff_seconds = self.feed.earliest_second_after(batch)
        new_failures = batch.where(R.is_server_error()).withColumnRenamed(
            "time", "failed_at"
        )
        failures = tables.read(self.PENDING).unionByName(
            new_failures, allowMissingColumns=True
        )
        new_successes = batch.where(~R.is_server_error()).select(
            *self.RECENT_SUCCESSES.columns
        )
        successes = tables.read(self.RECENT_SUCCESSES).unionByName(new_successes)

        is_settled = (
            clock.to_epoch_seconds("failed_at") + self.PATIENCE < cutoff_seconds
        )
        tables.drop(self.PENDING)
        tables.split(
            self._match(failures, successes), is_settled, self.SETTLED, self.PENDING
        )
        retained_successes = successes.where(clock.to_epoch_seconds() > cutoff_seconds)
        tables.replace(self.RECENT_SUCCESSES, retained_successes.distinct())

    def result(self) -> DataFrame:
        tables = self.store.snapshot()
        return tables.read(self.SETTLED).unionByName(tables.read(self.PENDING))

    def _match(self, failures: DataFrame, successes: DataFrame) -> DataFrame:
        """Set ``recovered_at`` to the first matching success, unless it is already earlier."""
        time_bucket = clock.time_bucket_index(self.PATIENCE)
        # Two buckets hold at most 600 distinct seconds, regardless of the host's traffic.
        success_times = (
            successes.withColumn("slot", explode(array(time_bucket - 1, time_bucket)))
            .groupBy("host", "endpoint", "slot")
            .agg(collect_set(clock.to_epoch_seconds()).alias("seconds"))
        )
        failure_second = clock.to_epoch_seconds("failed_at")
        retries = F.filter(
            "seconds",
            lambda second: (second - failure_second).between(1, self.PATIENCE),
        )
        first_retry = clock.from_epoch_seconds(array_min(retries))
        # Spark only splits skewed failure partitions if the other join side is also reshuffled.
        return (
            failures.withColumn(
                "slot", clock.time_bucket_index(self.PATIENCE, "failed_at")
            )
            .join(success_times.hint("rebalance"), ["host", "endpoint", "slot"], "left")
            .withColumn("recovered_at", least("recovered_at", first_retry))
            .select(*self.SETTLED.columns)
        )


def _latest_counts(versions: DataFrame, *keys: str) -> DataFrame:
    """Return the latest row per key: the one with the most 404s, since counts never decrease."""
    latest = max_by(struct("*"), "not_found").alias("latest")
    return versions.groupBy(*keys).agg(latest).select("latest.*")
