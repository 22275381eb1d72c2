"""Incrementally maintain daily totals per endpoint from batches of requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from hitledger.functions import clock
from hitledger.functions import requests as R
from hitledger.sources.scratch import staged
from hitledger.sources.store import Store, Table

DAILY_TOTALS = Table(
    "daily_endpoint_totals",
    "log_date date, endpoint string, requests bigint, not_found bigint, total_bytes bigint, "
    "first_batch string, last_batch string",
    partition_by="log_date",
)

_KEYS = ("log_date", "endpoint")
_MEASURES = ("requests", "not_found", "total_bytes")


def add_batch(store: Store, requests: DataFrame, batch_id: str) -> None:
    """Merge requests into the daily totals. Idempotent per ``batch_id``.

    Only the date partitions present in the batch are read and rewritten.
    """
    batch_totals = (
        requests.where(R.has_time())
        .groupBy(clock.log_date(), "endpoint")
        .agg(R.requests(), R.not_found_count(), R.total_bytes())
        .withColumn("batch", lit(batch_id))
    )

    def merge_totals(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return (
            existing.unionByName(updates, allowMissingColumns=True)
            .groupBy(*_KEYS)
            .agg(
                *R.sums(*_MEASURES),
                coalesce(F.max("first_batch"), F.max("batch")).alias("first_batch"),
                coalesce(F.max("batch"), F.max("last_batch")).alias("last_batch"),
            )
        )

    with store.change() as txn:
        if txn.claim(f"{DAILY_TOTALS.name}/{batch_id}"):
            with staged(store.spark, batch_totals) as updates:
                txn.merge(DAILY_TOTALS, updates, merge_totals)


def get_totals_with_merge_outcome(store: Store, latest_batch_id: str) -> DataFrame:
    """Return the stored totals, each labelled as inserted, updated or kept by the latest batch."""
    outcome = (
        when(col("first_batch") == latest_batch_id, "inserted")
        .when(col("last_batch") == latest_batch_id, "updated")
        .otherwise("kept")
    )
    return store.read(DAILY_TOTALS).select(*_KEYS, *_MEASURES, outcome.alias("outcome"))
