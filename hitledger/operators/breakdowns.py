"""Traffic breakdowns by origin and by requested resource."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    count,
    explode,
    expr,
    get,
    grouping_id,
    inline,
    isnotnull,
    length,
    lit,
    max_by,
    replace,
    sequence,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
)

from hitledger.functions import addresses, clock, endpoints
from hitledger.functions import requests as R
from hitledger.functions.text import after_first, ascii_lower, before_first
from hitledger.operators.ranking import arg_max
from hitledger.operators.shares import grand_total
from hitledger.sources.scratch import materialize


def traffic_subtotals(requests: DataFrame) -> DataFrame:
    """Aggregate traffic by month, method, protocol and status class, with all subtotals.

    ``summed_over`` is a bitmask of the rolled-up dimensions, from 8 for the month down to 1 for
    the status class. Requests are pre-aggregated by host before the cube expands the rows.
    """
    dimensions = ["log_month", "method", "protocol", "status_class"]
    return (
        requests.groupBy(
            clock.log_month(), "method", "protocol", R.status_class(), "host"
        )
        .agg(R.requests(), R.total_bytes())
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("summed_over"),
            R.distinct_host_count(),
            *R.sums("requests", "total_bytes"),
        )
        .select("summed_over", *dimensions, "requests", "hosts", "total_bytes")
    )


def domain_traffic(requests: DataFrame) -> DataFrame:
    """Aggregate traffic by origin: an IP's first three octets or a hostname's last two labels."""
    host = col("host")
    is_address = addresses.is_dotted_quad(host)
    host_type = (
        when(is_address, "address").when(host == "", "unknown").otherwise("name")
    )
    subnet = substring_index(host, ".", 3)
    domain = substring_index(host, ".", -2)
    return (
        _aggregate_by_host(requests)
        .withColumn("host", ascii_lower(host))
        .groupBy(
            host_type.alias("kind"),
            when(is_address, subnet).otherwise(domain).alias("origin"),
        )
        .agg(*_traffic_aggregates())
    )


def network_traffic(requests: DataFrame, networks: DataFrame) -> DataFrame:
    """Aggregate IPv4 traffic by CIDR block, using longest-prefix matching.

    Unmatched hosts are grouped under a null network. Each distinct address is looked up once per
    prefix length in use, which replaces a range join with an equi-join.
    """
    cidr_blocks = materialize(_parse_cidr_blocks(networks))
    # There are at most 33 prefix lengths. With no blocks, use [0] so the explode keeps the rows.
    prefix_lengths = cidr_blocks.agg(collect_set("length")).first()[0] or [0]
    starts_with_digit = (col("host") >= "0") & (col("host") < ":")
    measures = ["requests", "not_found", "total_bytes"]
    return (
        _aggregate_by_host(requests.where(starts_with_digit))
        .withColumn("address", addresses.ipv4_to_long(col("host")))
        .withColumn("length", explode(when(isnotnull("address"), lit(prefix_lengths))))
        .withColumn("bits", addresses.network_prefix(col("address"), col("length")))
        .join(cidr_blocks, ["length", "bits"], "left")
        .withColumn(
            "matched_length", when(col("network_id").isNotNull(), col("length"))
        )
        .groupBy("host", *measures)
        .agg(max_by("network_id", "matched_length").alias("network_id"))
        .groupBy("network_id")
        .agg(count("*").alias("hosts"), *R.sums(*measures))
        .join(networks, "network_id", "left")
        .select(
            "network_id",
            "cidr",
            "owner_name",
            "requests",
            "hosts",
            "not_found",
            "total_bytes",
        )
    )


def directory_traffic(requests: DataFrame) -> DataFrame:
    """Roll traffic up the directory tree: ``/a/b/c.gif`` counts towards /, /a/ and /a/b/."""
    directory = endpoints.directory().alias("folder")
    slash_count = length("folder") - length(replace("folder", lit("/")))
    ancestor = expr("concat(substring_index(folder, '/', depth + 1), '/')")
    return (
        _aggregate_by_host(requests.where(col("endpoint").startswith("/")), directory)
        .withColumn("depth", explode(sequence(lit(0), slash_count - 1)))
        .groupBy(ancestor.alias("directory"), "depth")
        .agg(*_traffic_aggregates())
    )


def file_type_traffic(requests: DataFrame) -> DataFrame:
    """Return the requests, errors, bytes and share of total bytes for each file extension."""
    per_type = materialize(
        requests.groupBy(endpoints.file_extension().alias("file_type")).agg(
            R.requests(), R.error_count(), R.not_found_count(), R.total_bytes()
        )
    )
    byte_share = try_divide("total_bytes", grand_total(per_type, "total_bytes"))
    return per_type.withColumn("byte_share", byte_share)


def query_parameter_usage(requests: DataFrame) -> DataFrame:
    """Return usage counts, distinct value count and top value per path and query parameter."""
    params = (
        requests.where(col("endpoint").contains("?"))
        .groupBy("endpoint")
        .count()
        .select(
            endpoints.path().alias("path"),
            endpoints.query_params().alias("pieces"),
            "count",
        )
        .withColumn(
            "names", transform("pieces", lambda piece: before_first(piece, "="))
        )
        .select("path", "count", inline(transform("pieces", _parse_query_parameter)))
    )
    return (
        params.groupBy("path", "param_name", "value")
        .agg(
            F.sum("count").alias("uses"),
            F.sum(when(col("is_first"), col("count"))).alias("requests"),
        )
        .groupBy("path", "param_name")
        .agg(
            *R.sums("uses", "requests"),
            count("*").alias("distinct_values"),
            arg_max("value", "uses").alias("top_value"),
            F.max("uses").alias("top_value_uses"),
        )
    )


def _parse_query_parameter(piece: Column, index: Column) -> Column:
    """Parse a parameter's name and value, flagging the name's first occurrence in the request."""
    name = get("names", index)
    return struct(
        name.alias("param_name"),
        after_first(piece, "=").alias("value"),
        (array_position("names", name) == index + 1).alias("is_first"),
    )


def _parse_cidr_blocks(networks: DataFrame) -> DataFrame:
    """Return valid blocks as ``(length, bits, network_id)``, deduplicated to the lowest id."""
    prefix_length = addresses.cidr_prefix_length(col("cidr"))
    prefix = addresses.network_prefix(
        addresses.ipv4_to_long(before_first("cidr", "/")), prefix_length
    )
    return (
        networks.groupBy(prefix_length.alias("length"), prefix.alias("bits"))
        .agg(F.min("network_id").alias("network_id"))
        .where(col("bits").isNotNull())
    )


def _aggregate_by_host(requests: DataFrame, *extra_keys: Column) -> DataFrame:
    return requests.groupBy("host", *extra_keys).agg(
        R.requests(), R.not_found_count(), R.total_bytes()
    )


def _traffic_aggregates() -> list[Column]:
    return [
        *R.sums("requests"),
        R.distinct_host_count(),
        *R.sums("not_found", "total_bytes"),
    ]
