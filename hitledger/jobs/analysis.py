"""End-to-end standard analysis, from a directory of log files to a single report table.

Running the report operators separately would require parsing the log fourteen times or persisting
it. Instead, it is parsed once and aggregated over three grouping sets in the same pass. Each set's
counts are stored in their own partition, and every report is rolled up from one of them.
"""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofmonth,
    desc,
    grouping,
    hour,
    isnotnull,
    isnull,
    lit,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from hitledger.functions import requests as R
from hitledger.operators import parsing
from hitledger.sources.logfiles import scan_for_parsing
from hitledger.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Analysis:
    """Counts of input and dropped lines, plus ``reports`` as ``(report, item, amount)`` rows."""

    lines: int
    null_lines: int
    lines_without_status: int
    reports: DataFrame


def analyse_logs(spark: SparkSession, log_dir: str, pattern: str = "*.gz") -> Analysis:
    """Run ``analyse_lines`` on the log files in ``log_dir``."""
    return analyse_lines(scan_for_parsing(spark, log_dir, pattern))


def analyse_lines(lines: DataFrame) -> Analysis:
    """Parse, audit and clean lines, and report on sizes, statuses, hosts, endpoints and 404s."""
    parsed = parsing.with_clean_fields(lines)
    counts = materialize(_count_by_dimension(parsed), partition_by="counted_by")

    size_counts = counts.where(col("counted_by") == "content_size")
    audit_filters = {
        "lines": lit(True),
        "null_lines": col("is_null_line"),
        "lines_without_status": ~col("is_null_line") & isnull("status"),
    }
    totals = (
        zeroifnull(F.sum(when(cond, col("count")))) for cond in audit_filters.values()
    )
    audit_counts = dict(zip(audit_filters, size_counts.agg(*totals).first()))
    log.info("Audit of the log: %s", audit_counts)

    labelled_reports = (
        report.toDF("item", "amount").selectExpr(
            f"'{name}' AS report", "string(item) AS item", "double(amount) AS amount"
        )
        for name, report in _build_reports(parsing.drop_missing_status(counts)).items()
    )
    return Analysis(**audit_counts, reports=reduce(DataFrame.union, labelled_reports))


def _count_by_dimension(parsed: DataFrame) -> DataFrame:
    """Count rows by host, by endpoint and by size; ``counted_by`` identifies the grouping set."""
    grouping_sets = [
        ["status", "host", "day", "hour"],
        ["status", "endpoint"],
        ["status", "content_size", "is_null_line"],
    ]
    derived_columns = {
        "day": dayofmonth("time"),
        "hour": when(R.is_not_found(), hour("time")),
        "is_null_line": isnull("value"),
    }
    keys = dict.fromkeys(key for grouping_set in grouping_sets for key in grouping_set)
    counted_by = coalesce(
        *(when(grouping(dim) == 0, dim) for _, dim, *_ in grouping_sets)
    )
    grouped = parsed.withColumns(derived_columns).groupingSets(grouping_sets, *keys)
    return grouped.agg(F.count("*").alias("count"), counted_by.alias("counted_by"))


def _build_reports(counts: DataFrame) -> dict[str, DataFrame]:
    """Return a two-column (item, amount) DataFrame for each report, keyed by report name."""

    def sum_counts(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).agg(*R.sums("count"))

    def top_k(df: DataFrame, key: str, k: int) -> DataFrame:
        return sum_counts(df, key).orderBy(desc("count"), key).limit(k)

    host_counts, endpoint_counts, size_counts = (
        counts.where(col("counted_by") == key)
        for key in ("host", "endpoint", "content_size")
    )
    not_found_counts = host_counts.where(R.is_not_found())
    dated_counts = host_counts.where(isnotnull("day"))
    return {
        "content_size": _summarise_sizes(size_counts),
        "status": sum_counts(size_counts, "status"),
        "top_hosts": top_k(host_counts, "host", 10),
        "top_endpoints": top_k(endpoint_counts, "endpoint", 20),
        "top_error_endpoints": top_k(
            endpoint_counts.where(R.is_error()), "endpoint", 10
        ),
        "unique_hosts": host_counts.agg(lit("all"), R.distinct_host_count()),
        "daily_hosts": host_counts.groupBy("day").agg(R.distinct_host_count()),
        "daily_avg_reqs": dated_counts.groupBy("day").agg(
            F.sum("count") / R.distinct_host_count()
        ),
        "not_found_total": not_found_counts.agg(lit("all"), zeroifnull(F.sum("count"))),
        "not_found_endpoints": top_k(
            endpoint_counts.where(R.is_not_found()), "endpoint", 20
        ),
        "not_found_hosts": top_k(not_found_counts, "host", 20),
        "not_found_by_day": sum_counts(not_found_counts, "day"),
        "not_found_top_days": top_k(not_found_counts, "day", 3),
        "not_found_by_hour": sum_counts(not_found_counts, "hour"),
    }


def _summarise_sizes(size_counts: DataFrame) -> DataFrame:
    size = col("content_size").cast("double")
    count = col("count")
    mean = F.sum(size * count) / F.sum(count)
    squared_deviations = count * (size - size_counts.agg(mean).scalar()) ** 2
    return (
        size_counts.withColumn("squares", squared_deviations)
        .agg(
            zeroifnull(F.sum(count)).alias("count"),
            mean.alias("mean"),
            sqrt(try_divide(F.sum("squares"), F.sum(count) - 1)).alias("stddev"),
            F.min(size).alias("min"),
            F.max(size).alias("max"),
        )
        .unpivot([], None, "item", "amount")
    )
