"""Feed ingestion and log shipper health monitoring."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, to_date, when

from hitledger.functions import clock
from hitledger.functions import requests as R
from hitledger.operators import parsing
from hitledger.sources.store import Snapshot, Table
from hitledger.sources.tables import REQUEST_FIELDS, SCHEMAS
from hitledger.streaming.feed import MAX_SHIPPING_LAG
from hitledger.streaming.job import FeedJob

FEED_REQUEST_FIELDS = (
    f"message_id bigint, server_name string, shipped_at timestamp_ntz, {REQUEST_FIELDS}"
)


class CleanRequests(FeedJob):
    """Appends deduplicated messages to ``REQUESTS``, quarantining those without a status."""

    REQUESTS = Table(
        "requests", f"{FEED_REQUEST_FIELDS}, ship_date date", partition_by="ship_date"
    )
    QUARANTINE = Table("quarantine", SCHEMAS["log_feed"])

    output_mode = "append"

    def changes(self, messages: DataFrame) -> DataFrame:
        return self.feed.once(messages)

    def apply(self, tables: Snapshot, batch: DataFrame) -> None:
        parsed = parsing.with_clean_fields(batch).withColumn(
            "ship_date", to_date("shipped_at")
        )
        tables.split(parsed, R.has_status(), self.REQUESTS, self.QUARANTINE)

    def result(self) -> DataFrame:
        return self.store.read(self.REQUESTS).drop("ship_date")


class FeedHealth(FeedJob):
    """Counts duplicate, unparseable and late messages per server and shipping hour."""

    HEALTH = Table(
        "feed_health",
        "hour_start timestamp_ntz, server_name string, messages bigint, resent bigint, "
        "unreadable bigint, late bigint, max_lag_seconds bigint, log_date date",
        partition_by="log_date",
    )

    output_mode = "append"

    def changes(self, messages: DataFrame) -> DataFrame:
        def to_metrics(
            df: DataFrame, is_first_delivery: bool, lag: Column
        ) -> DataFrame:
            return df.select(
                clock.truncate(clock.HOUR, "shipped_at").alias("hour_start"),
                "server_name",
                lit(int(is_first_delivery)).alias("messages"),
                lit(-1 if is_first_delivery else 1).alias("resent"),
                (lag.isNull() & is_first_delivery).cast("int").alias("unreadable"),
                when(lag > MAX_SHIPPING_LAG, 1).otherwise(0).alias("late"),
                lag.alias("max_lag_seconds"),
                clock.log_date("shipped_at"),
            )

        # Every delivery adds 1 to resent and each unique message subtracts 1, leaving duplicates.
        deduplicated = parsing.with_clean_fields(self.feed.once(messages))
        lag = when(
            R.has_status(),
            clock.to_epoch_seconds("shipped_at") - clock.to_epoch_seconds(),
        )
        return to_metrics(deduplicated, True, lag).union(
            to_metrics(messages, False, lit(None).cast("bigint"))
        )

    def apply(self, tables: Snapshot, batch: DataFrame) -> None:
        def merge_metrics(existing: DataFrame, updates: DataFrame) -> DataFrame:
            grouped = existing.unionByName(updates).groupBy(
                "hour_start", "server_name", "log_date"
            )
            return grouped.agg(
                *R.sums("messages", "resent", "unreadable", "late"),
                F.max("max_lag_seconds").alias("max_lag_seconds"),
            )

        tables.merge(self.HEALTH, batch, merge_metrics)

    def result(self) -> DataFrame:
        return self.store.read(self.HEALTH).drop("log_date")
