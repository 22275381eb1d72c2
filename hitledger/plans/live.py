"""Queries that replay the recorded ``log_feed`` through a streaming job."""

from pyspark.sql import DataFrame, SparkSession

from hitledger.plans.definitions import FEED_CTES, REQUEST_COLUMNS
from hitledger.sources.tables import read_history, read_table
from hitledger.streaming import alerts, ingest, traffic


def stream_clean_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate feed messages into a stored request table."""
    return ingest.CleanRequests.replay(read_table(spark, data_dir, "log_feed"))


STREAM_CLEAN_REQUESTS_SQL = f"""
WITH {FEED_CTES} SELECT message_id, server_name, shipped_at, {REQUEST_COLUMNS} FROM requests
"""


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, unparseable and late messages per server and hour."""
    return ingest.FeedHealth.replay(read_table(spark, data_dir, "log_feed"))


STREAM_FEED_HEALTH_SQL = f"""
WITH {FEED_CTES},
lags AS (
    SELECT date_trunc('hour', shipped_at) AS hour_start, server_name, copies,
           if(status IS NULL, NULL, date_diff('second', time, shipped_at)) AS lag
    FROM parsed JOIN (SELECT message_id, count(*) AS copies FROM log_feed GROUP BY message_id)
         USING (message_id)
)
SELECT hour_start, server_name, count(*) AS messages, sum(copies - 1)::BIGINT AS resent,
       count(*) - count(lag) AS unreadable, count(*) FILTER (lag > 3600) AS late,
       max(lag) AS max_lag_seconds
FROM lags GROUP BY hour_start, server_name
"""


def stream_status_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and bytes per status in 5-minute tumbling windows, excluding late data."""
    return traffic.StatusWindows.replay(read_table(spark, data_dir, "log_feed"))


STREAM_STATUS_WINDOWS_SQL = f"""
WITH {FEED_CTES}
SELECT time_bucket(INTERVAL 5 MINUTE, time) AS window_start, status, count(*) AS requests,
       sum(content_size)::BIGINT AS total_bytes
FROM on_time GROUP BY window_start, status
"""


def stream_daily_requests_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requests, distinct hosts, requests per host and 404s for each date."""
    return traffic.DailyRequestsPerHost.replay(read_table(spark, data_dir, "log_feed"))


STREAM_DAILY_REQUESTS_PER_HOST_SQL = f"""
WITH {FEED_CTES}
SELECT time::DATE AS log_date, count(*) AS total_reqs, count(DISTINCT host) AS total_hosts,
       total_reqs / total_hosts AS avg_reqs, count(*) FILTER (status = 404) AS not_found
FROM requests WHERE time IS NOT NULL GROUP BY log_date
"""


def stream_top_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 endpoints by request count and the top 20 by 404 count."""
    return traffic.TopEndpoints.replay(read_table(spark, data_dir, "log_feed"))


STREAM_TOP_ENDPOINTS_SQL = f"""
WITH {FEED_CTES}
SELECT ranking,
       (row_number() OVER (PARTITION BY ranking ORDER BY count(*) DESC, endpoint))::INT AS position,
       endpoint, count(*) AS count
FROM (SELECT 'all' AS ranking, endpoint FROM requests
      UNION ALL SELECT 'not_found', endpoint FROM requests WHERE status = 404)
GROUP BY ranking, endpoint QUALIFY position <= 20
"""


def stream_host_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build host sessions from out-of-order events."""
    return traffic.HostSessions.replay(read_table(spark, data_dir, "log_feed"))


STREAM_HOST_SESSIONS_SQL = f"""
WITH {FEED_CTES},
marked AS (
    SELECT *, time - lag(time) OVER (PARTITION BY host ORDER BY time) > INTERVAL 1800 SECOND
                  AS starts
    FROM on_time WHERE host <> ''
)
SELECT host, min(time) AS session_start, max(time) AS session_end, count(*) AS requests,
       count(*) FILTER (status = 404) AS not_found, sum(content_size)::BIGINT AS total_bytes
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY host ORDER BY time) AS n FROM marked)
GROUP BY host, n
"""


def stream_not_found_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each 10-minute sliding window where a host reaches the 404 threshold."""
    return alerts.NotFoundAlerts.replay(read_table(spark, data_dir, "log_feed"))


STREAM_NOT_FOUND_ALERTS_SQL = f"""
WITH {FEED_CTES}
SELECT window_start, host, count(*) AS not_found, min(time) AS first_time, max(time) AS last_time
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, time) - to_minutes(unnest([0, 5])) AS window_start
      FROM on_time WHERE status = 404 AND host <> '')
GROUP BY window_start, host HAVING count(*) >= 5
"""


def stream_newly_broken_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find endpoints with 404s in the feed that were healthy at the end of the request history."""
    feed = read_table(spark, data_dir, "log_feed")
    history = read_history(spark, data_dir)
    return alerts.NewlyBrokenEndpoints.replay(feed, history=history)


STREAM_NEWLY_BROKEN_ENDPOINTS_SQL = f"""
WITH {FEED_CTES},
working AS (
    SELECT endpoint, time AS last_ok FROM request_history
    WHERE time IS NOT NULL AND endpoint <> '' AND status IN (200, 304, 404)
    QUALIFY status <> 404
        AND row_number() OVER (PARTITION BY endpoint ORDER BY time DESC, request_id DESC) = 1
)
SELECT endpoint, last_ok, count(*) AS not_found, min(shipped_at) AS first_shipped,
       max(shipped_at) AS last_shipped
FROM requests JOIN working USING (endpoint) WHERE status = 404 GROUP BY endpoint, last_ok
"""


def stream_error_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each server error to the same host's successful retry, if any."""
    return alerts.ErrorRecovery.replay(read_table(spark, data_dir, "log_feed"))


STREAM_ERROR_RECOVERY_SQL = f"""
WITH {FEED_CTES}
SELECT message_id, host, endpoint, status, time AS failed_at,
       (SELECT min(retry.time) FROM on_time retry
        WHERE retry.host = failure.host AND retry.endpoint = failure.endpoint
          AND retry.status BETWEEN 200 AND 399
          AND date_diff('second', failure.time, retry.time) BETWEEN 1 AND 300) AS recovered_at
FROM on_time failure WHERE status BETWEEN 500 AND 599 AND host <> '' AND endpoint <> ''
"""
