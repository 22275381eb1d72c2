"""Maintain daily HyperLogLog sketches for estimating unique hosts over longer periods."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import hll_union_agg

from hitledger.functions import requests as R
from hitledger.operators.sketches import daily_host_sketches, unique_hosts_from_sketches
from hitledger.sources.store import Store, Table

HOST_SKETCHES = Table("host_sketches", "log_date date, requests bigint, sketch binary")


def add_batch(store: Store, requests: DataFrame, batch_id: str) -> None:
    """Merge requests into the daily sketches. Idempotent per ``batch_id``."""
    with store.change() as txn:
        if txn.claim(f"{HOST_SKETCHES.name}/{batch_id}"):
            combined = txn.read(HOST_SKETCHES).unionByName(
                daily_host_sketches(requests)
            )
            sketch = hll_union_agg("sketch").alias("sketch")
            txn.replace(
                HOST_SKETCHES,
                combined.groupBy("log_date").agg(*R.sums("requests"), sketch),
            )


def estimate_unique_hosts(store: Store) -> DataFrame:
    """Return request counts and estimated hosts per day, week and month from the sketches alone."""
    return unique_hosts_from_sketches(store.read(HOST_SKETCHES))
