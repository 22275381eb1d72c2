"""Approximate queries that use bounded-size sketches at the cost of a small, known error."""

from pyspark.sql import DataFrame, SparkSession

from hitledger.jobs import host_sketches
from hitledger.operators import sketches
from hitledger.operators.parsing import timed_requests
from hitledger.plans.cleaning import clean_access_log
from hitledger.sources.store import Store
from hitledger.sources.tables import read_history, read_lines


def approx_unique_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct hosts per day, week and month from stored daily sketches."""
    store = Store.temporary(spark)
    host_sketches.add_batch(
        store, timed_requests(read_lines(spark, data_dir)), "access_log"
    )
    return host_sketches.estimate_unique_hosts(store)


def approx_endpoint_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct hosts per endpoint."""
    return sketches.approx_endpoint_audience(read_history(spark, data_dir))


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of response size per date."""
    return sketches.approx_size_quantiles(clean_access_log(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter hosts and endpoints without keeping a count for every key."""
    return sketches.approx_heavy_hitters(clean_access_log(spark, data_dir))
