"""Spark session settings used and recommended by the library."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

MIN_SLICE_ROWS_SETTING = "spark.hitledger.minSliceRows"


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the minimum number of rows per task when splitting a hot key."""
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, "100000"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes. A negative value means disabled."""
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session on the same SparkContext with a copy of this session's settings."""
    return SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())


@contextmanager
def overridden(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on context exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
