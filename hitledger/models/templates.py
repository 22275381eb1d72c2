"""Infer route templates that group the long tail of endpoints into a few patterns.

Paths with the same number of segments are compared position by position, as in frequent-word
log clustering (Vaarandi, 2003). A segment that is common in its slot (path depth, position and
file extension) is a literal, and any other is a variable. For example,
``/birds/heron/img/map.gif`` may become ``/{name}/{name}/img/map.gif``. Query strings are ignored.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    concat_ws,
    count,
    greatest,
    lit,
    nullif,
    posexplode,
    regexp_count,
    split,
    struct,
    when,
)

from hitledger.functions import endpoints
from hitledger.functions import requests as R
from hitledger.operators.ranking import arg_max
from hitledger.operators.shares import grand_total, with_group_totals
from hitledger.sources.scratch import materialize

# A segment is common if it occurs in at least this share of its slot's distinct endpoints.
MIN_COMMON_SEGMENT_SHARE = 0.02
# Literals and file extensions with traffic below either threshold are treated as typos.
MIN_REQUESTS = 5
MIN_TRAFFIC_SHARE = 0.0005

_NUMERIC_SEGMENT_PATTERN = r"^\d+(\.\w+)?\z"


def endpoint_templates(requests: DataFrame, max_literals: int = 8) -> DataFrame:
    """Return the endpoint count, most requested path and traffic for each inferred ``template``."""
    return (
        infer_path_templates(requests, max_literals)
        .groupBy("template")
        .agg(
            *R.sums("endpoints"),
            arg_max("path", "requests").alias("example"),
            *R.sums("requests", "not_found", "total_bytes"),
        )
    )


def infer_path_templates(requests: DataFrame, max_literals: int = 8) -> DataFrame:
    """Return every ``path`` with its traffic and its inferred ``template``.

    A slot is still treated as a variable if it has more than ``max_literals`` common segments,
    or if they cover at most half of its endpoints. A segment that receives the majority of its
    slot's requests is a literal regardless of these two rules.
    """
    paths = materialize(
        requests.groupBy("endpoint")
        .agg(R.requests(), R.not_found_count(), R.total_bytes())
        .groupBy(endpoints.path().alias("path"))
        .agg(
            count("*").alias("endpoints"),
            *R.sums("requests", "not_found", "total_bytes"),
        )
    )
    is_last = col("position") == col("depth")
    segments = (
        paths.withColumn("depth", regexp_count("path", lit("/")))
        .select("*", posexplode(split("path", "/")).alias("position", "segment"))
        .withColumn(
            "file_type",
            when(is_last, endpoints.file_extension("segment")).otherwise(""),
        )
    )
    request_threshold = greatest(
        lit(MIN_REQUESTS), grand_total(paths, "requests") * MIN_TRAFFIC_SHARE
    )
    meets_threshold = col("requests") >= request_threshold
    literals = (
        _find_literal_segments(segments, max_literals)
        .where(meets_threshold)
        .select("position", "segment")
    )
    file_types = (
        segments.groupBy("file_type").agg(*R.sums("requests")).where(meets_threshold)
    )

    segment = col("segment")
    placeholder = when(segment.rlike(_NUMERIC_SEGMENT_PATTERN), "{number}").otherwise(
        "{name}"
    )
    extension = when(col("is_known_type"), nullif("file_type", lit("")))
    token = when(col("is_word") | (segment == ""), segment).otherwise(
        concat_ws(".", placeholder, extension)
    )
    sorted_tokens = array_sort(collect_list(struct("position", token.alias("piece"))))
    return (
        segments.join(
            _materialize_flagged_keys(literals, "is_word"),
            ["position", "segment"],
            "left",
        )
        .join(
            _materialize_flagged_keys(file_types.select("file_type"), "is_known_type"),
            "file_type",
            "left",
        )
        .groupBy(*paths.columns)
        .agg(array_join(sorted_tokens["piece"], "/").alias("template"))
    )


def _find_literal_segments(segments: DataFrame, max_literals: int) -> DataFrame:
    slot = struct("depth", "position", "file_type").alias("place")
    segment_counts = segments.groupBy(slot, "position", "segment").agg(
        *R.sums("endpoints", "requests")
    )
    counts_with_totals = with_group_totals(
        segment_counts,
        "place",
        "segment",
        all_endpoints="endpoints",
        all_requests="requests",
    )
    is_common = col("endpoints") >= MIN_COMMON_SEGMENT_SHARE * col("all_endpoints")
    is_dominant = col("requests") * 2 > col("all_requests")
    slot_window = Window.partitionBy("place")
    is_low_cardinality = count("*").over(slot_window) <= max_literals
    covers_majority = F.sum("endpoints").over(slot_window) * 2 > col("all_endpoints")
    # The filter limits each window partition to 1 / MIN_COMMON_SEGMENT_SHARE + 1 rows.
    return (
        counts_with_totals.where(is_common | is_dominant)
        .withColumn("is_choice", is_low_cardinality & covers_majority)
        .where(col("is_choice") | is_dominant)
        .where(~col("segment").rlike(_NUMERIC_SEGMENT_PATTERN))
    )


def _materialize_flagged_keys(keys: DataFrame, flag_column: str) -> DataFrame:
    return materialize(keys.distinct().withColumn(flag_column, lit(True)))
