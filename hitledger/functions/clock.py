"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` convert these values through the session
time zone, shifting any that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor, lit, trunc

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def timestamp_literal(value: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def to_epoch_seconds(time: Column | str = "time") -> Column:
    """Return whole seconds since 1970-01-01 00:00, without time zone conversion."""
    return (_to_column(time) - expr(_EPOCH)).cast("bigint")


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of ``to_epoch_seconds``."""
    return expr(_EPOCH) + _to_column(seconds).cast("interval second")


def time_bucket_index(bucket_seconds: int, time: Column | str = "time") -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp."""
    return floor(to_epoch_seconds(time) / bucket_seconds)


def time_bucket_start(bucket_seconds: int, bucket_index: Column | str) -> Column:
    """Return the start time of a bucket identified by ``time_bucket_index``."""
    return from_epoch_seconds(_to_column(bucket_index) * bucket_seconds)


def truncate(bucket_seconds: int, time: Column | str = "time") -> Column:
    """Round the timestamp down to a multiple of ``bucket_seconds``."""
    return time_bucket_start(bucket_seconds, time_bucket_index(bucket_seconds, time))


def log_date(time: Column | str = "time") -> Column:
    """Return the calendar date, aliased as ``log_date``."""
    return _to_column(time).cast("date").alias("log_date")


def log_month(time: Column | str = "time") -> Column:
    """Return the first day of the month, aliased as ``log_month``."""
    return trunc(_to_column(time).cast("date"), "month").alias("log_month")


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
