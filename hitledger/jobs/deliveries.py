"""Incrementally load delivered log files into a request table, handling redeliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, max_by, struct

from hitledger.functions import requests as R
from hitledger.operators.parsing import clean_access_log
from hitledger.sources.scratch import materialize
from hitledger.sources.store import Store, Table
from hitledger.sources.tables import REQUEST_FIELDS

DELIVERIES = Table(
    "deliveries", "file_id bigint, file_name string, delivered_at timestamp_ntz"
)
DELIVERED_REQUESTS = Table(
    "delivered_requests",
    f"file_id bigint, {REQUEST_FIELDS}, delivery_date date",
    partition_by="delivery_date",
)


def load_new_deliveries(store: Store, files: DataFrame, lines: DataFrame) -> int:
    """Load the ``files`` that have not been processed yet and return their count.

    Only ``.gz`` files count as deliveries. The latest delivery of a file name replaces the rows
    from earlier ones, regardless of load order. Existing rows are rewritten only in the date
    partitions that contain a superseded delivery.
    """
    with store.change() as txn:
        processed_files = txn.read(DELIVERIES)
        incoming_files = files.where(col("file_name").endswith(".gz")).select(
            *DELIVERIES.columns
        )
        new_files = materialize(
            incoming_files.join(processed_files, "file_id", "left_anti")
        )
        new_file_count = new_files.count()
        if not new_file_count:
            return 0

        previous = _get_latest_deliveries(processed_files).toDF(
            "file_name", "replaced_id", "replaced_date"
        )
        changes = materialize(
            _get_latest_deliveries(processed_files.unionByName(new_files))
            .join(previous, "file_name", "left")
            .where(~col("file_id").eqNullSafe(col("replaced_id")))
        )
        affected_dates = changes.agg(collect_set("replaced_date")).first()[0]
        replaced_ids = changes.select(col("replaced_id").alias("file_id"))
        retained = txn.read(DELIVERED_REQUESTS, affected_dates).join(
            replaced_ids, "file_id", "left_anti"
        )
        new_requests = clean_access_log(lines.join(changes, "file_id")).select(
            *retained.columns
        )
        txn.replace(
            DELIVERED_REQUESTS, retained.unionByName(new_requests), affected_dates
        )
        txn.append(DELIVERIES, new_files)
        return new_file_count


def summarise_stored_files(store: Store) -> DataFrame:
    """Return the current delivery and its request statistics for each file name."""
    snapshot = store.snapshot()
    file_stats = (
        snapshot.read(DELIVERED_REQUESTS)
        .groupBy("file_id")
        .agg(R.requests(), R.not_found_count(), R.total_bytes(), *R.time_span())
    )
    return (
        _get_latest_deliveries(snapshot.read(DELIVERIES))
        .join(file_stats, "file_id", "left")
        .select("file_name", *file_stats.columns)
        .fillna(0)
    )


def _get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy("file_name").agg(
        max_by("file_id", struct("delivered_at", "file_id")).alias("file_id"),
        F.max("delivered_at").cast("date").alias("delivery_date"),
    )
