"""Queries for traffic by origin and requested resource, and for bandwidth usage."""

from pyspark.sql import DataFrame, SparkSession

from hitledger.operators import bandwidth, breakdowns
from hitledger.plans.cleaning import clean_access_log
from hitledger.plans.definitions import LOG_CTES
from hitledger.sources.tables import read_history, read_table

_TRAFFIC_AGGREGATES = """count(*) AS requests, count(DISTINCT host) AS hosts,
       count(*) FILTER (status = 404) AS not_found, sum(content_size)::BIGINT AS total_bytes"""


def traffic_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic over a cube of month, method, protocol and status class."""
    return breakdowns.traffic_subtotals(read_history(spark, data_dir))


TRAFFIC_SUBTOTALS_SQL = """
SELECT grouping(log_month, method, protocol, status_class)::INT AS summed_over,
       log_month, method, protocol, status_class, count(*) AS requests,
       count(DISTINCT host) AS hosts, sum(content_size)::BIGINT AS total_bytes
FROM (SELECT *, date_trunc('month', time)::DATE AS log_month, status // 100 AS status_class
      FROM request_history)
GROUP BY CUBE (log_month, method, protocol, status_class) HAVING count(*) > 0
"""


def domain_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by host domain or subnet."""
    return breakdowns.domain_traffic(read_history(spark, data_dir))


DOMAIN_TRAFFIC_SQL = rf"""
SELECT CASE WHEN regexp_full_match(host, '\d{{1,3}}(\.\d{{1,3}}){{3}}') THEN 'address'
            WHEN host = '' THEN 'unknown' ELSE 'name' END AS kind,
       regexp_extract(host, if(kind = 'address', '^\d+\.\d+\.\d+', '([^.]*\.)?[^.]*$')) AS origin,
       {_TRAFFIC_AGGREGATES}
FROM (SELECT * REPLACE (translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                        'abcdefghijklmnopqrstuvwxyz') AS host)
      FROM request_history)
GROUP BY ALL
"""


def network_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate IPv4 traffic by CIDR block using longest-prefix matching."""
    networks = read_table(spark, data_dir, "networks")
    return breakdowns.network_traffic(read_history(spark, data_dir), networks)


NETWORK_TRAFFIC_SQL = rf"""
WITH hits AS (
    SELECT *, TRY_CAST(split(host, '.') AS BIGINT[]) AS o,
           ((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4] AS address
    FROM request_history
    WHERE regexp_full_match(host, '\d{{1,3}}(\.\d{{1,3}}){{3}}') AND list_max(o) <= 255
), blocks AS (
    SELECT *, TRY_CAST(regexp_split_to_array(cidr, '[./]') AS BIGINT[]) AS o,
           (2 ** (32 - o[5]))::BIGINT AS size,
           (((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4]) // size * size AS low
    FROM networks
    WHERE regexp_full_match(cidr, '\d{{1,3}}(\.\d{{1,3}}){{3}}/\d\d?')
      AND list_max(o) <= 255 AND o[5] <= 32
), matched AS (
    SELECT network_id, cidr, owner_name, host, status, content_size
    FROM hits LEFT JOIN blocks ON address >= low AND address < low + size
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY size, network_id) = 1
)
SELECT network_id, cidr, owner_name, {_TRAFFIC_AGGREGATES} FROM matched GROUP BY ALL
"""


def directory_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up requests, distinct hosts and bytes through the site's directory tree."""
    return breakdowns.directory_traffic(read_history(spark, data_dir))


DIRECTORY_TRAFFIC_SQL = f"""
WITH prefixes AS (
    SELECT *, endpoint[:unnest(generate_series(1, length(split_part(endpoint, '?', 1))))]
                  AS directory
    FROM request_history WHERE endpoint LIKE '/%'
)
SELECT directory, (len(split(directory, '/')) - 2)::INT AS depth, {_TRAFFIC_AGGREGATES}
FROM prefixes WHERE directory LIKE '%/' GROUP BY directory
"""


def file_type_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, bytes and errors by file extension."""
    return breakdowns.file_type_traffic(clean_access_log(spark, data_dir))


FILE_TYPE_TRAFFIC_SQL = rf"""
WITH {LOG_CTES},
types AS (
    SELECT lower(regexp_extract(split_part(endpoint, '?', 1), '\.([A-Za-z0-9]{{1,8}})$', 1))
               AS file_type,
           count(*) AS requests, count(*) FILTER (status <> 200) AS errors,
           count(*) FILTER (status = 404) AS not_found, sum(content_size)::BIGINT AS total_bytes
    FROM requests GROUP BY file_type
)
SELECT *, total_bytes / nullif(sum(total_bytes) OVER (), 0) AS byte_share FROM types
"""


def query_parameter_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise query parameter usage per path."""
    return breakdowns.query_parameter_usage(read_history(spark, data_dir))


QUERY_PARAMETER_USAGE_SQL = r"""
WITH pieces AS (
    SELECT request_id, path, split_part(piece, '=', 1) AS param_name,
           regexp_extract(piece, '=(.*)', 1, 's') AS value,
           count(*) OVER (PARTITION BY path, param_name, value) AS value_uses
    FROM (SELECT request_id, split_part(endpoint, '?', 1) AS path,
                 unnest(split(regexp_extract(endpoint, '\?(.*)', 1, 's'), '&')) AS piece
          FROM request_history)
    WHERE piece <> ''
)
SELECT path, param_name, count(*) AS uses, count(DISTINCT request_id) AS requests,
       count(DISTINCT value) AS distinct_values,
       first(value ORDER BY value_uses DESC, value) AS top_value, max(value_uses) AS top_value_uses
FROM pieces GROUP BY path, param_name
"""


def content_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact response size percentiles per status."""
    return bandwidth.content_size_percentiles(read_history(spark, data_dir))


CONTENT_SIZE_PERCENTILES_SQL = """
SELECT status, requests, sizes[(50 * requests + 99) // 100] AS p50,
       sizes[(90 * requests + 99) // 100] AS p90, sizes[(99 * requests + 99) // 100] AS p99,
       sizes[-1] AS max_size
FROM (SELECT status, count(*) AS requests, list(content_size ORDER BY content_size) AS sizes
      FROM request_history GROUP BY status)
"""


def endpoint_bandwidth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all endpoints by bytes sent, with the cumulative share of total bytes."""
    return bandwidth.endpoint_bandwidth_ranking(read_history(spark, data_dir))


ENDPOINT_BANDWIDTH_RANKING_SQL = """
SELECT endpoint, row_number() OVER ranking AS position, requests, total_bytes,
       (sum(total_bytes) OVER ranking)::BIGINT AS running_bytes,
       running_bytes / nullif(sum(total_bytes) OVER (), 0) AS running_share
FROM (SELECT endpoint, count(*) AS requests, sum(content_size)::BIGINT AS total_bytes
      FROM request_history GROUP BY endpoint)
WINDOW ranking AS (ORDER BY total_bytes DESC, endpoint)
"""


def not_modified_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bytes saved by browser caching (304 responses) per date and endpoint."""
    return bandwidth.not_modified_savings(read_history(spark, data_dir))


NOT_MODIFIED_SAVINGS_SQL = """
WITH used AS (SELECT * FROM request_history WHERE time IS NOT NULL AND endpoint <> ''),
cached AS (SELECT endpoint, time FROM used WHERE status = 304),
sent AS (
    SELECT endpoint, time, arg_max(content_size, request_id) AS size
    FROM used WHERE status = 200 AND content_size > 0 GROUP BY endpoint, time
)
SELECT cached.time::DATE AS log_date, cached.endpoint, count(*) AS not_modified,
       count(*) - count(size) AS unmatched, coalesce(sum(size), 0)::BIGINT AS saved_bytes
FROM cached ASOF LEFT JOIN sent ON cached.endpoint = sent.endpoint AND cached.time >= sent.time
GROUP BY ALL
"""


def aborted_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count aborted downloads and wasted bytes per endpoint."""
    return bandwidth.aborted_downloads(read_history(spark, data_dir))


ABORTED_DOWNLOADS_SQL = r"""
WITH responses AS (
    SELECT endpoint, time, host, content_size AS size, count(*) AS n FROM request_history
    WHERE status = 200 AND method = 'GET' AND content_size > 0
      AND regexp_matches(endpoint, '\.(pdf|zip|mp4)$')
    GROUP BY ALL
),
marked AS (
    SELECT *, row_number() OVER by_time AS place,
           if(size IN (lag(size) OVER by_time, lead(size) OVER by_time), size, NULL) AS confirmed
    FROM responses WINDOW by_time AS (PARTITION BY endpoint ORDER BY time NULLS FIRST, host, size)
),
judged AS (
    SELECT *, coalesce(arg_max(confirmed, place) OVER (file ORDER BY place),
                       arg_min(confirmed, place) OVER file, max(size) OVER file) AS in_force
    FROM marked WINDOW file AS (PARTITION BY endpoint)
)
SELECT endpoint, arg_max(in_force, place) AS full_size,
       sum(if(size >= in_force, n, 0))::BIGINT AS completed,
       sum(if(size < in_force, n, 0))::BIGINT AS aborted,
       sum(if(size < in_force, n * size, 0))::BIGINT AS wasted_bytes
FROM judged GROUP BY endpoint
"""
