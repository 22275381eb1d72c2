"""Streaming source for the folder where log shippers write messages as Parquet files."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_dt_interval,
    spark_partition_id,
    timestamp_seconds,
    unix_seconds,
)

from hitledger.functions import clock
from hitledger.sources.tables import SCHEMAS

# A request is on time if it is shipped at most this many seconds before or after its request time.
MAX_SHIPPING_LAG = clock.HOUR

# The watermark starts at 1970, so event times are shifted forward by whole days (~2,000 years).
_EVENT_TIME_SHIFT = 730_000 * clock.DAY


@dataclass(frozen=True)
class Feed:
    """A message source and its ordering guarantee.

    ``max_disorder`` guarantees that no message is first delivered after one shipped more than that
    many seconds later. This lets jobs evict old state; duplicates may still arrive at any time.
    A message that arrives after its state could have been evicted is not counted, and is written
    to the job's ``OVERDUE`` table. Without ``max_disorder``, messages may arrive in any order, at
    the cost of keeping every message ID in state.
    """

    folder: str
    max_disorder: int | None = None
    max_bytes_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the message stream, including duplicates."""
        reader = spark.readStream.schema(SCHEMAS["log_feed"])
        if self.max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_batch)
        return reader.parquet(self.folder, recursiveFileLookup=True)

    def once(self, messages: DataFrame) -> DataFrame:
        """Deduplicate a stream that has ``message_id`` and ``shipped_at`` columns."""
        if self.max_disorder is None:
            return _deduplicate_messages(messages)
        watermarked = _with_event_time(messages, col("shipped_at"), self.max_disorder)
        return _deduplicate_messages(watermarked, "event_time").drop("event_time")

    def once_by_request_time(self, requests: DataFrame) -> DataFrame:
        """Deduplicate on-time requests, adding request time as a watermarked ``event_time``."""
        delay_seconds = 2 * MAX_SHIPPING_LAG + self._promised_disorder()
        return _deduplicate_messages(
            _with_event_time(requests, col("time"), delay_seconds), "event_time"
        )

    def earliest_second_after(self, batch: DataFrame) -> int:
        """Return the earliest possible epoch second of an on-time request in a later batch."""
        last_shipped = batch.agg(F.max(clock.to_epoch_seconds("shipped_at"))).first()[0]
        return last_shipped - self._promised_disorder() - MAX_SHIPPING_LAG

    def _promised_disorder(self) -> int:
        if self.max_disorder is None:
            raise ValueError(
                "Closing windows and sessions needs a feed with a max_disorder"
            )
        return self.max_disorder


def is_on_time() -> Column:
    """Check that ``shipped_at`` is within ``MAX_SHIPPING_LAG`` of ``time``; false for nulls."""
    lag = F.abs(col("shipped_at") - col("time"))
    return coalesce(lag <= make_dt_interval(secs=lit(MAX_SHIPPING_LAG)), lit(False))


def to_wall_clock_time(event_time: Column | str) -> Column:
    """Convert a shifted ``event_time`` or window boundary back to wall-clock time."""
    return clock.from_epoch_seconds(unix_seconds(event_time) - _EVENT_TIME_SHIFT)


def is_behind_watermark(epoch_seconds: Column, watermark_ms: int) -> Column:
    """Check whether the watermark would drop a row with this wall-clock time."""
    return (epoch_seconds + _EVENT_TIME_SHIFT) * 1000 <= watermark_ms


def _deduplicate_messages(messages: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate in two stages, salting first to avoid skew when a shipper keeps resending."""
    keys = ["message_id", *extra_keys]
    salted = messages.withColumn("_salt", spark_partition_id())
    return salted.dropDuplicates([*keys, "_salt"]).drop("_salt").dropDuplicates(keys)


def _with_event_time(
    messages: DataFrame, time_col: Column, delay_seconds: int
) -> DataFrame:
    # Watermarks need instants. Treat wall-clock time as UTC so the session time zone has no effect.
    event_time = timestamp_seconds(clock.to_epoch_seconds(time_col) + _EVENT_TIME_SHIFT)
    timestamped = messages.withColumn("event_time", event_time)
    # Add one second because Spark drops rows that fall exactly on the watermark.
    return timestamped.withWatermark("event_time", f"{delay_seconds + 1} seconds")
