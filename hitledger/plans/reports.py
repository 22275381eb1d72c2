"""The standard size, status, host, endpoint, daily and 404 reports on ``access_log``."""

from pyspark.sql import DataFrame, SparkSession

from hitledger.functions.requests import NOT_FOUND
from hitledger.operators import errors, parsing, traffic
from hitledger.plans.cleaning import clean_access_log
from hitledger.plans.definitions import LOG_CTES, REQUEST_COLUMNS
from hitledger.sources.tables import read_lines


def content_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, mean, standard deviation and count of response sizes."""
    return traffic.content_size_stats(clean_access_log(spark, data_dir))


CONTENT_SIZE_STATS_SQL = f"""
WITH {LOG_CTES}
SELECT min(content_size) AS min_content_size, max(content_size) AS max_content_size,
       avg(content_size) AS mean_content_size, stddev_samp(content_size) AS std_content_size,
       count(*) AS count_content_size
FROM requests
"""


def describe_content_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return response size statistics as a five-row summary."""
    return traffic.describe_content_size(clean_access_log(spark, data_dir))


DESCRIBE_CONTENT_SIZE_SQL = f"""
SELECT unnest(['count', 'mean', 'stddev', 'min', 'max']) AS summary,
       unnest([count_content_size, mean_content_size, std_content_size,
               min_content_size, max_content_size]) AS content_size
FROM ({CONTENT_SIZE_STATS_SQL})
"""


def status_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per status code."""
    return traffic.status_frequency(clean_access_log(spark, data_dir))


STATUS_FREQUENCY_SQL = f"""
WITH {LOG_CTES} SELECT status, count(*) AS count FROM requests GROUP BY status ORDER BY status
"""


def distinct_status_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct status codes."""
    return traffic.distinct_status_count(clean_access_log(spark, data_dir))


DISTINCT_STATUS_COUNT_SQL = (
    f"SELECT count(*) AS distinct_statuses FROM ({STATUS_FREQUENCY_SQL})"
)


def status_log_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request count and its natural logarithm for each status code."""
    return traffic.status_log_frequency(clean_access_log(spark, data_dir))


STATUS_LOG_FREQUENCY_SQL = f"""
SELECT *, ln(count) AS log_count FROM ({STATUS_FREQUENCY_SQL}) ORDER BY status
"""


def status_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status codes in descending order of frequency."""
    return traffic.status_ranking(clean_access_log(spark, data_dir))


STATUS_RANKING_SQL = (
    f"SELECT * FROM ({STATUS_LOG_FREQUENCY_SQL}) ORDER BY count DESC, status"
)


def status_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count, log-scaled count and rank of each status code."""
    return traffic.status_code_report(clean_access_log(spark, data_dir))


STATUS_CODE_REPORT_SQL = f"""
SELECT *, (row_number() OVER (ORDER BY count DESC, status))::INT AS count_rank,
       count(*) OVER () AS distinct_statuses
FROM ({STATUS_LOG_FREQUENCY_SQL}) ORDER BY status
"""


def top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 hosts by request count."""
    return traffic.top_hosts(clean_access_log(spark, data_dir))


TOP_HOSTS_SQL = f"""
WITH {LOG_CTES}
SELECT host, count(*) AS count FROM requests GROUP BY host ORDER BY count DESC, host LIMIT 10
"""


def top_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 endpoints by request count."""
    return traffic.top_endpoints(clean_access_log(spark, data_dir))


TOP_ENDPOINTS_SQL = f"""
WITH {LOG_CTES}
SELECT endpoint, count(*) AS count FROM requests
GROUP BY endpoint ORDER BY count DESC, endpoint LIMIT 20
"""


def unique_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct host count."""
    return traffic.unique_hosts(clean_access_log(spark, data_dir))


UNIQUE_HOSTS_SQL = (
    f"WITH {LOG_CTES} SELECT count(DISTINCT host) AS unique_hosts FROM requests"
)


def host_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the host and day of month for each request."""
    return traffic.host_days(clean_access_log(spark, data_dir))


HOST_DAYS_SQL = f"WITH {LOG_CTES} SELECT host, day(time)::INT AS day FROM requests"


def distinct_host_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (host, day of month) pairs."""
    return traffic.distinct_host_days(clean_access_log(spark, data_dir))


DISTINCT_HOST_DAYS_SQL = f"SELECT DISTINCT * FROM ({HOST_DAYS_SQL})"


def daily_unique_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct host count by day of month."""
    return traffic.daily_unique_hosts(clean_access_log(spark, data_dir))


DAILY_UNIQUE_HOSTS_SQL = f"""
SELECT day, count(*) AS total_hosts FROM ({DISTINCT_HOST_DAYS_SQL})
GROUP BY day ORDER BY day NULLS FIRST
"""


def daily_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by day of month."""
    return traffic.daily_requests(clean_access_log(spark, data_dir))


DAILY_REQUESTS_SQL = f"""
SELECT day, count(*) AS total_reqs FROM ({HOST_DAYS_SQL}) GROUP BY day ORDER BY day NULLS FIRST
"""


def daily_requests_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total requests, distinct hosts and average requests per host by day of month."""
    return traffic.daily_requests_per_host(clean_access_log(spark, data_dir))


DAILY_REQUESTS_PER_HOST_SQL = f"""
SELECT day, total_reqs, total_hosts, total_reqs / total_hosts AS avg_reqs
FROM ({DAILY_REQUESTS_SQL}) JOIN ({DAILY_UNIQUE_HOSTS_SQL}) USING (day) ORDER BY day
"""


def non_200_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all requests with a non-200 status."""
    return errors.non_200_requests(clean_access_log(spark, data_dir))


NON_200_REQUESTS_SQL = f"""
WITH {LOG_CTES} SELECT line_id, {REQUEST_COLUMNS} FROM requests WHERE status <> 200
"""


def top_error_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 endpoints by non-200 response count."""
    return errors.top_error_endpoints(clean_access_log(spark, data_dir))


TOP_ERROR_ENDPOINTS_SQL = f"""
SELECT endpoint, count(*) AS count FROM ({NON_200_REQUESTS_SQL})
GROUP BY endpoint ORDER BY count DESC, endpoint LIMIT 10
"""


def endpoint_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each endpoint's response counts by status class and its failure rate."""
    return errors.endpoint_error_rates(clean_access_log(spark, data_dir))


ENDPOINT_ERROR_RATES_SQL = f"""
WITH {LOG_CTES}
SELECT endpoint, count(*) AS requests,
       count(*) FILTER (status // 100 = 2) AS n_2xx, count(*) FILTER (status // 100 = 3) AS n_3xx,
       count(*) FILTER (status // 100 = 4) AS n_4xx, count(*) FILTER (status // 100 = 5) AS n_5xx,
       count(*) FILTER (status NOT BETWEEN 200 AND 599) AS n_other,
       (n_4xx + n_5xx) / count(*) AS failure_rate
FROM requests GROUP BY endpoint
"""


def not_found_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all requests with a 404 status."""
    return parsing.requests_with_status(read_lines(spark, data_dir), NOT_FOUND)


NOT_FOUND_REQUESTS_SQL = f"""
WITH {LOG_CTES} SELECT line_id, {REQUEST_COLUMNS} FROM requests WHERE status = 404
"""


def not_found_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 404 responses."""
    return errors.not_found_count(not_found_requests(spark, data_dir))


NOT_FOUND_COUNT_SQL = f"SELECT count(*) AS total_404 FROM ({NOT_FOUND_REQUESTS_SQL})"


def top_not_found_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 endpoints by 404 count."""
    return errors.top_not_found_endpoints(not_found_requests(spark, data_dir))


TOP_NOT_FOUND_ENDPOINTS_SQL = f"""
SELECT endpoint, count(*) AS count FROM ({NOT_FOUND_REQUESTS_SQL})
GROUP BY endpoint ORDER BY count DESC, endpoint LIMIT 20
"""


def top_not_found_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 hosts by 404 count."""
    return errors.top_not_found_hosts(not_found_requests(spark, data_dir))


TOP_NOT_FOUND_HOSTS_SQL = f"""
SELECT host, count(*) AS count FROM ({NOT_FOUND_REQUESTS_SQL})
GROUP BY host ORDER BY count DESC, host LIMIT 20
"""


def not_found_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 404 responses by day of month."""
    return errors.not_found_by_day(not_found_requests(spark, data_dir))


NOT_FOUND_BY_DAY_SQL = f"""
SELECT day(time)::INT AS day, count(*) AS count FROM ({NOT_FOUND_REQUESTS_SQL})
GROUP BY day ORDER BY day NULLS FIRST
"""


def top_not_found_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 days of the month by 404 count."""
    return errors.top_not_found_days(not_found_requests(spark, data_dir))


TOP_NOT_FOUND_DAYS_SQL = f"""
SELECT * FROM ({NOT_FOUND_BY_DAY_SQL}) ORDER BY count DESC, day NULLS FIRST LIMIT 3
"""


def not_found_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 404 responses by hour of day."""
    return errors.not_found_by_hour(not_found_requests(spark, data_dir))


NOT_FOUND_BY_HOUR_SQL = f"""
SELECT hour(time)::INT AS hour, count(*) AS count FROM ({NOT_FOUND_REQUESTS_SQL})
GROUP BY hour ORDER BY hour NULLS FIRST
"""


def not_found_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full 404 report: total, top endpoints, hosts and days, and counts over time."""
    return errors.not_found_report(not_found_requests(spark, data_dir))


NOT_FOUND_REPORT_SQL = f"""
SELECT section, position::INT AS position, item, count FROM (
    SELECT 'total' AS section, 1 AS position, 'all' AS item, total_404 AS count
    FROM ({NOT_FOUND_COUNT_SQL})
    UNION ALL
    SELECT 'top_endpoints', row_number() OVER (ORDER BY count DESC, endpoint), endpoint, count
    FROM ({TOP_NOT_FOUND_ENDPOINTS_SQL})
    UNION ALL
    SELECT 'top_hosts', row_number() OVER (ORDER BY count DESC, host), host, count
    FROM ({TOP_NOT_FOUND_HOSTS_SQL})
    UNION ALL
    SELECT 'top_days', row_number() OVER (ORDER BY count DESC, day NULLS FIRST), day::TEXT, count
    FROM ({TOP_NOT_FOUND_DAYS_SQL})
    UNION ALL
    SELECT 'by_day', row_number() OVER (ORDER BY day NULLS FIRST), day::TEXT, count
    FROM ({NOT_FOUND_BY_DAY_SQL})
    UNION ALL
    SELECT 'by_hour', row_number() OVER (ORDER BY hour NULLS FIRST), hour::TEXT, count
    FROM ({NOT_FOUND_BY_HOUR_SQL})
)
"""
