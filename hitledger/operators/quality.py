"""Data quality checks that report missing values in a log and the effects of cleaning."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    dense_rank,
    explode,
    isnotnull,
    isnull,
    lead,
    lit,
    map_from_arrays,
    min_by,
    nullif,
    split,
    when,
)

from hitledger.functions import clf
from hitledger.functions import requests as R
from hitledger.operators.parsing import (
    FIELDS,
    drop_missing_status,
    fill_content_size,
    with_clean_fields,
    with_fields,
)
from hitledger.operators.skew import has_hot_key
from hitledger.sources.scratch import materialize

TEXT_FIELDS = ("host", "method", "endpoint", "protocol")


def sample_lines(
    rows: DataFrame, n: int = 15, order_by: str | None = None
) -> DataFrame:
    """Return the first ``n`` rows for inspection, or ``n`` arbitrary rows without ``order_by``."""
    return (rows.orderBy(order_by) if order_by else rows).limit(n)


def table_shape(rows: DataFrame) -> DataFrame:
    """Return a single row with the row and column counts."""
    return rows.agg(
        count("*").alias("n_rows"), lit(len(rows.columns)).alias("n_columns")
    )


def null_line_count(lines: DataFrame) -> DataFrame:
    """Return a single row with the number of null lines. Empty lines do not count as null."""
    return lines.agg(count_if(isnull("value")).alias("null_lines"))


def null_counts(rows: DataFrame) -> DataFrame:
    """Return a single row with the null count of each column."""
    return rows.agg(*(count_if(isnull(name)).alias(name) for name in rows.columns))


def blank_counts(requests: DataFrame) -> DataFrame:
    """Return a single row counting each text field's empty strings, which null checks miss."""
    return requests.agg(
        *(count_if(col(name) == "").alias(name) for name in TEXT_FIELDS)
    )


def bad_rows(parsed: DataFrame) -> DataFrame:
    """Return parsed rows with a null in any field."""
    # Text fields are null only when status is also null. Checking them would extract them twice.
    return parsed.where(_any_null(("status", "content_size")))


def lines_missing_status(lines: DataFrame) -> DataFrame:
    """Return non-null lines without a status, which cleaning drops."""
    return lines.where(~clf.has_status(col("value")))


def lines_missing_size(lines: DataFrame) -> DataFrame:
    """Return non-null lines that do not end in a byte count."""
    return lines.where(~clf.has_size(col("value")))


def parse_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the non-null lines that cleaning drops, with any fields that can still be parsed."""
    return with_fields(lines).where(isnotnull("value") & isnull("status"))


def missing_value_audit(lines: DataFrame) -> DataFrame:
    """Report the log's shape and null counts when raw, parsed, and after each cleaning step.

    Both cleaning steps depend only on which fields are null, so the log is read once and
    aggregated to one placeholder row per null pattern, and the steps are applied to those rows.
    """
    placeholders = [when(isnotnull(name), 1).alias(name) for name in ("value", *FIELDS)]
    null_patterns = materialize(with_fields(lines).groupBy(*placeholders).count())
    with_status = drop_missing_status(null_patterns)
    stages = [
        _audit_stage("raw", null_patterns, ("value",)),
        _audit_stage("parsed", null_patterns, FIELDS),
        _audit_stage("dropped", with_status, FIELDS),
        _audit_stage("filled", fill_content_size(with_status), FIELDS),
    ]
    return reduce(DataFrame.unionByName, stages)


def count_parse_errors_by_file(lines: DataFrame) -> DataFrame:
    """Count total lines and lines missing a status, time or endpoint per ``file_id``."""
    no_status = isnull("status")
    error_flags = {
        "no_status": no_status,
        "no_time": ~no_status & ~R.has_time(),
        "no_endpoint": ~no_status & ~R.has_endpoint(),
    }
    flagged = with_clean_fields(lines).withColumns(error_flags)
    return flagged.groupBy("file_id").agg(
        count("*").alias("n_lines"),
        *(count_if(name).alias(name) for name in error_flags),
        count_if(reduce(or_, map(col, error_flags))).alias("faulty"),
    )


def line_damage_report(lines: DataFrame) -> DataFrame:
    """Report the line count, file count and first line ID for each type of parse error.

    ``lines`` must have ``line_id`` and ``file_id``. A line with a status can have several errors.
    """
    line = col("value")
    field_checks = {
        "no_host": ~R.has_host(),
        "no_timestamp": col("timestamp") == "",
        "impossible_time": (col("timestamp") != "")
        & clf.parse_local_timestamp(col("timestamp")).isNull(),
        "no_request": ~R.has_endpoint(),
        "no_protocol": R.has_endpoint() & (col("protocol") == ""),
        "unknown_status": ~col("status").between(100, 599),
        "unreadable_size": isnull("content_size") & ~line.endswith("-"),
    }
    reject_reason = (
        when(line.isNull(), "null_line")
        .when(line == "", "empty_line")
        .otherwise("no_status")
    )
    field_errors = concat_ws(
        " ", *(when(condition, name) for name, condition in field_checks.items())
    )
    error_types = when(R.has_status(), nullif(field_errors, lit(""))).otherwise(
        reject_reason
    )
    return (
        with_fields(lines)
        .withColumn("damage", explode(split(error_types, " ")))
        .groupBy("damage")
        .agg(
            count("*").alias("n_lines"),
            count_distinct("file_id").alias("n_files"),
            F.min("line_id").alias("first_line_id"),
        )
    )


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Find duplicate non-empty lines, which suggest that data was delivered more than once.

    ``lines`` must have ``line_id`` and ``file_id``. It is counted eagerly and read up to two more
    times later, so it should be a plain table scan or a materialized table. Most lines are unique,
    so they are shuffled once without aggregation. Hot keys are pre-aggregated to avoid skew.
    """
    lines = lines.where(col("value") != "")
    is_hot = has_hot_key(lines, "value")
    non_hot_duplicates = _repeats_by_sorting(lines.where(~is_hot))
    return non_hot_duplicates.unionByName(
        _find_duplicates_by_partial_agg(lines.where(is_hot))
    )


def _repeats_by_sorting(lines: DataFrame) -> DataFrame:
    """Find duplicates in one shuffle; sorted by file, the last copy's dense rank is the file count."""
    window = Window.partitionBy("value").orderBy("file_id")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        lines.select(
            F.min("line_id").over(running_window).alias("first_line_id"),
            min_by("file_id", "line_id").over(running_window).alias("first_file_id"),
            "value",
            count("*").over(running_window).alias("copies"),
            dense_rank().over(window).cast("bigint").alias("n_files"),
            lead(lit(False), default=True).over(window).alias("is_last"),
        )
        .where("is_last AND copies > 1")
        .drop("is_last")
    )


def _find_duplicates_by_partial_agg(lines: DataFrame) -> DataFrame:
    """Find duplicates in two shuffles, using partial aggregation so no task gets every copy."""
    per_file = lines.groupBy("value", "file_id").agg(
        count("*").alias("copies"), F.min("line_id").alias("line_id")
    )
    return (
        per_file.groupBy("value")
        .agg(
            F.min("line_id").alias("first_line_id"),
            min_by("file_id", "line_id").alias("first_file_id"),
            F.sum("copies").alias("copies"),
            count("*").alias("n_files"),
        )
        .where(col("copies") > 1)
        .select("first_line_id", "first_file_id", "value", "copies", "n_files")
    )


def _audit_stage(
    stage: str, null_patterns: DataFrame, columns: tuple[str, ...]
) -> DataFrame:
    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    nulls_per_column = array(*(count_rows_where(isnull(name)) for name in columns))
    totals = null_patterns.agg(
        count_rows_where(lit(True)).alias("n_rows"),
        count_rows_where(_any_null(columns)).alias("bad_rows"),
        map_from_arrays(lit(list(columns)), nulls_per_column).alias("nulls"),
    )
    return totals.select(
        "*", explode("nulls").alias("column_name", "null_count")
    ).select(
        lit(stage).alias("stage"),
        "column_name",
        "n_rows",
        lit(len(columns)).alias("n_columns"),
        "null_count",
        "bad_rows",
    )


def _any_null(columns: tuple[str, ...]) -> Column:
    return reduce(or_, map(isnull, columns))
