"""Streaming versions of the status, daily, top-endpoint and session reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, when

from hitledger.functions import clock
from hitledger.functions import requests as R
from hitledger.operators.parsing import clean_access_log, timed_requests
from hitledger.operators.ranking import top_k_per_group
from hitledger.operators.sessions import SESSION_GAP, extend_sessions
from hitledger.sources.store import Snapshot, Table
from hitledger.streaming.feed import is_on_time
from hitledger.streaming.ingest import FEED_REQUEST_FIELDS
from hitledger.streaming.job import FeedJob


class StatusWindows(FeedJob):
    """Aggregates requests and bytes per status in five-minute windows of request time.

    Requests that are not on time are excluded from the windows and written to ``SET_ASIDE``.
    """

    WINDOWS = Table(
        "status_windows",
        "window_start timestamp_ntz, status int, requests bigint, total_bytes bigint, "
        "log_date date",
        partition_by="log_date",
    )
    SET_ASIDE = Table("set_aside", FEED_REQUEST_FIELDS)
    WIDTH = 5 * clock.MINUTE

    output_mode = "append"
    expects_order = True

    def changes(self, messages: DataFrame) -> DataFrame:
        return clean_access_log(self.feed.once(messages))

    def apply(self, tables: Snapshot, batch: DataFrame) -> None:
        def merge_metrics(existing: DataFrame, updates: DataFrame) -> DataFrame:
            grouped = existing.unionByName(updates).groupBy(
                "window_start", "status", "log_date"
            )
            return grouped.agg(*R.sums("requests", "total_bytes"))

        metrics = batch.where(is_on_time()).select(
            clock.truncate(self.WIDTH).alias("window_start"),
            "status",
            lit(1).alias("requests"),
            col("content_size").alias("total_bytes"),
            clock.log_date(),
        )
        tables.merge(self.WINDOWS, metrics, merge_metrics)
        tables.append(self.SET_ASIDE, batch.where(~is_on_time()))

    def result(self) -> DataFrame:
        return self.store.read(self.WINDOWS).drop("log_date")


class DailyRequestsPerHost(FeedJob):
    """Maintains exact daily counts of requests, distinct hosts and 404s.

    Arbitrarily late records can update earlier dates, so the hosts for every date stay in state.
    """

    DAILY = Table(
        "daily_requests_per_host",
        "log_date date, total_reqs bigint, total_hosts bigint, avg_reqs double, not_found bigint",
    )

    def changes(self, messages: DataFrame) -> DataFrame:
        requests = timed_requests(self.feed.once(messages)).select(
            clock.log_date(), "status"
        )
        daily_hosts = (
            timed_requests(messages).select(clock.log_date(), "host").dropDuplicates()
        )
        return (
            requests.unionByName(daily_hosts, allowMissingColumns=True)
            .groupBy("log_date")
            .agg(
                count("status").alias("total_reqs"),
                count("host").alias("total_hosts"),
                R.not_found_count(),
            )
            .withColumn("avg_reqs", col("total_reqs") / col("total_hosts"))
        )

    def apply(self, tables: Snapshot, batch: DataFrame) -> None:
        tables.upsert(self.DAILY, batch, ["log_date"])

    def result(self) -> DataFrame:
        return self.store.read(self.DAILY)


class TopEndpoints(FeedJob):
    """Maintains exact top-k endpoint rankings by request count and by 404 count.

    Counts never decrease, so the only candidates are the previous top k and the endpoints updated
    in the batch. All other counts stay in state and are not read.
    """

    RANKINGS = Table(
        "rankings", "ranking string, position int, endpoint string, count bigint"
    )
    LENGTH = 20

    def changes(self, messages: DataFrame) -> DataFrame:
        rankings = when(R.is_not_found(), lit(["all", "not_found"])).otherwise(
            lit(["all"])
        )
        return (
            clean_access_log(self.feed.once(messages))
            .select(explode(rankings).alias("ranking"), "endpoint")
            .groupBy("ranking", "endpoint")
            .count()
        )

    def apply(self, tables: Snapshot, batch: DataFrame) -> None:
        candidates = (
            tables.read(self.RANKINGS)
            .drop("position")
            .unionByName(batch)
            .groupBy("ranking", "endpoint")
            .agg(F.max("count").alias("count"))
        )
        order_by = [desc("count"), "endpoint"]
        top_endpoints = top_k_per_group(candidates, ["ranking"], order_by, self.LENGTH)
        tables.replace(self.RANKINGS, top_endpoints)

    def result(self) -> DataFrame:
        return self.store.read(self.RANKINGS)


class HostSessions(FeedJob):
    """Sessionizes on-time requests and appends each finished session exactly once.

    Unfinished sessions are kept in ``OPEN``, where an out-of-order request can extend a session
    or merge it with the next one. Unlike session window state, this table can also be queried
    for currently active hosts.
    """

    FINISHED = Table(
        "finished_sessions",
        "host string, session_start timestamp_ntz, session_end timestamp_ntz, "
        "requests bigint, not_found bigint, total_bytes bigint",
    )
    OPEN = Table("open_sessions", FINISHED.schema)

    output_mode = "append"
    expects_order = True

    def changes(self, messages: DataFrame) -> DataFrame:
        eligible_requests = timed_requests(messages).where(is_on_time() & R.has_host())
        return self.feed.once(
            eligible_requests.select(
                "message_id", "shipped_at", "host", "status", "content_size", "time"
            )
        )

    def apply(self, tables: Snapshot, batch: DataFrame) -> None:
        session_expiry = clock.to_epoch_seconds("session_end") + SESSION_GAP
        is_finished = session_expiry < self.feed.earliest_second_after(batch)
        sessions = extend_sessions(tables.read(self.OPEN), batch)
        tables.drop(self.OPEN)
        tables.split(sessions, is_finished, self.FINISHED, self.OPEN)

    def result(self) -> DataFrame:
        tables = self.store.snapshot()
        return tables.read(self.FINISHED).unionByName(tables.read(self.OPEN))
