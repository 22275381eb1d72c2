"""Log retention: roll up expired requests into hourly aggregates."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hitledger.functions import clock
from hitledger.functions import requests as R
from hitledger.sources.store import Store, Table
from hitledger.sources.tables import SCHEMAS

HISTORY = Table(
    "history", f"{SCHEMAS['request_history']}, log_date date", partition_by="log_date"
)
ARCHIVE = Table(
    "hourly_archive",
    "hour_start timestamp_ntz, status int, requests bigint, total_bytes bigint",
)


def store_history(store: Store, requests: DataFrame) -> None:
    """Overwrite the history table with ``requests``, partitioned by date to make expiry cheap."""
    with store.change() as tables:
        tables.replace(HISTORY, requests.withColumn("log_date", clock.log_date()))


def expire_requests(store: Store, cutoff: datetime, table: Table = HISTORY) -> None:
    """Roll up requests before ``cutoff`` into the archive and delete them from ``table``.

    Both tables are updated atomically. Fully expired partitions are dropped without a rewrite,
    and requests without a timestamp never expire. Late-arriving requests are added to the
    archive on the next run, so reloading files for expired dates would double-count them.
    """
    is_expired = col("time") < clock.timestamp_literal(cutoff)
    last_expired_date = (cutoff - datetime.resolution).date()
    with store.change() as tables:
        dates = [day for day in tables.dates(table) if day and day <= last_expired_date]
        expired = tables.read(table, dates).where(is_expired)
        if expired.isEmpty():
            return

        combined = tables.read(ARCHIVE).unionByName(_aggregate_hourly(expired))
        archive = combined.groupBy("hour_start", "status").agg(
            *R.sums("requests", "total_bytes")
        )
        tables.replace(ARCHIVE, archive)
        retained_on_cutoff_date = tables.read(table, [cutoff.date()]).where(~is_expired)
        tables.drop(table, dates)
        if cutoff.date() in dates:
            tables.append(table, retained_on_cutoff_date)


def summarise_retention(store: Store, table: Table = HISTORY) -> DataFrame:
    """Return hourly totals for both the detail table and the archive."""
    tables = store.snapshot()
    detail = _aggregate_hourly(tables.read(table)).select(
        lit("detail").alias("store"), "*"
    )
    return detail.union(tables.read(ARCHIVE).select(lit("archive"), "*"))


def _aggregate_hourly(requests: DataFrame) -> DataFrame:
    grouped = requests.groupBy(clock.truncate(clock.HOUR).alias("hour_start"), "status")
    return grouped.agg(R.requests(), R.total_bytes())
