"""Parse raw log lines into typed requests.

The log goes through three stages:

* *lines* hold the raw text in ``value``;
* *parsed* rows have the seven ``FIELDS``, one row per line;
* *requests* are the parsed rows that have a status, with missing sizes filled and ``timestamp``
  replaced by ``time``.

Extra columns, such as a line or file ID, are passed through. These operators never fail on a
malformed line, and fields that a query does not use are never extracted.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode

from hitledger.functions import clf
from hitledger.functions import requests as R

FIELDS = (
    "host",
    "timestamp",
    "method",
    "endpoint",
    "protocol",
    "status",
    "content_size",
)


def with_fields(lines: DataFrame) -> DataFrame:
    """Add the seven parsed fields, keeping the raw line. All fields are null for a null line."""
    with_prefix = _with_column_no_pushdown(
        lines, "_head", clf.extract_well_formed_prefix(col("value"))
    )
    return with_prefix.withColumns(_field_columns()).drop("_head")


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Parse every line into its seven fields without dropping any rows."""
    return with_fields(lines).drop("value")


def extract_host(lines: DataFrame) -> DataFrame:
    """Extract the dotted hostname or IP address at the start of each line."""
    return _extract(lines, "host")


def extract_timestamp(lines: DataFrame) -> DataFrame:
    """Extract each line's bracketed timestamp as a string, including its UTC offset."""
    return _extract(lines, "timestamp")


def extract_request(lines: DataFrame) -> DataFrame:
    """Extract the method, endpoint and protocol from each line's quoted request."""
    return _extract(lines, "method", "endpoint", "protocol")


def extract_status(lines: DataFrame) -> DataFrame:
    """Extract the status code, taken as the first three-digit token of each line."""
    return _extract(lines, "status")


def extract_content_size(lines: DataFrame) -> DataFrame:
    """Extract the byte count at the end of each line."""
    return _extract(lines, "content_size")


def with_event_time(parsed: DataFrame) -> DataFrame:
    """Replace ``timestamp`` with ``time``, the server's local time, or null if unparseable."""
    return parsed.withColumn("time", clf.parse_local_timestamp(col("timestamp"))).drop(
        "timestamp"
    )


def drop_missing_status(parsed: DataFrame) -> DataFrame:
    """Drop rows without a status. These are the only rows that cleaning removes."""
    return parsed.where(R.has_status())


def fill_content_size(parsed: DataFrame, value: int = 0) -> DataFrame:
    """Fill missing sizes, which servers log as ``-`` when they send no body."""
    return parsed.fillna(value, subset=["content_size"])


def with_clean_fields(lines: DataFrame) -> DataFrame:
    """Add the cleaned request fields to every raw line, including lines without a status."""
    return with_event_time(fill_content_size(with_fields(lines)))


def clean_access_log(lines: DataFrame) -> DataFrame:
    """Parse and clean lines into requests. Persist the result to avoid reparsing per report."""
    return _clean(parse_access_log(lines))


def timed_requests(lines: DataFrame) -> DataFrame:
    """Return requests that have a valid time, with their ``utc_offset`` in seconds."""
    offset = clf.utc_offset_seconds(col("timestamp"))
    requests = _clean(parse_access_log(lines).withColumn("utc_offset", offset))
    return _with_column_no_pushdown(requests, "time", col("time")).where(R.has_time())


def requests_with_status(lines: DataFrame, status: int) -> DataFrame:
    """Return requests with the given status, prefiltering lines by substring before parsing."""
    candidates = lines.where(col("value").contains(f"{status:03d}"))
    return clean_access_log(candidates).where(R.status_in(status))


def _clean(parsed: DataFrame) -> DataFrame:
    return with_event_time(fill_content_size(drop_missing_status(parsed)))


def _extract(lines: DataFrame, *fields: str) -> DataFrame:
    return parse_access_log(lines).drop(
        *(field for field in FIELDS if field not in fields)
    )


@cache
def _field_columns() -> dict[str, Column]:
    """Build the field expressions once: they take hundreds of JVM calls and every query uses them."""
    return clf.parse_fields(col("value"), col("_head"))


def _with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so later filters do not recompute it.

    Spark pushes a filter below a projection by inlining the projected expression once per
    reference. It cannot push the filter below a generator, even a single-element one.
    """
    return df.withColumn(name, explode(array(value)))
