"""Traffic time series queries."""

from pyspark.sql import DataFrame, SparkSession

from hitledger.operators import timeline
from hitledger.operators.parsing import timed_requests
from hitledger.plans.definitions import LOG_CTES
from hitledger.sources.tables import read_history, read_lines, read_table


def calendar_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily traffic series with a 7-day average and week-over-week change."""
    return timeline.calendar_daily_traffic(read_history(spark, data_dir))


_CALENDAR_CTE = """
calendar AS (
    SELECT unnest(generate_series(min(time)::DATE, max(time)::DATE, INTERVAL 1 DAY))::DATE
               AS log_date
    FROM request_history
)"""

CALENDAR_DAILY_TRAFFIC_SQL = f"""
WITH {_CALENDAR_CTE},
daily AS (
    SELECT log_date, count(time) AS requests, count(DISTINCT host) AS hosts,
           count(*) FILTER (status <> 200) AS errors, count(*) FILTER (status = 404) AS not_found,
           coalesce(sum(content_size), 0)::BIGINT AS total_bytes
    FROM calendar LEFT JOIN request_history ON time::DATE = log_date GROUP BY log_date
)
SELECT *, avg(requests) OVER (ORDER BY log_date ROWS 6 PRECEDING) AS avg_requests_7d,
       requests - lag(requests, 7) OVER (ORDER BY log_date) AS week_change
FROM daily
"""


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average request and 404 counts by weekday and hour."""
    return timeline.weekday_hour_profile(read_history(spark, data_dir))


WEEKDAY_HOUR_PROFILE_SQL = f"""
WITH {_CALENDAR_CTE}, hours AS (SELECT log_date, unnest(range(24))::INT AS hour FROM calendar)
SELECT isodow(log_date)::INT AS weekday, hour, count(DISTINCT log_date) AS n_dates,
       count(time) AS requests, requests / n_dates AS avg_requests,
       count(*) FILTER (status = 404) / n_dates AS avg_not_found
FROM hours LEFT JOIN request_history ON time::DATE = log_date AND hour(time) = hour
GROUP BY weekday, hour
"""


def server_load_by_utc_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each server's share of the hourly load, with local times normalized to UTC."""
    requests = timed_requests(read_lines(spark, data_dir, "file_id"))
    return timeline.server_load_by_utc_hour(
        requests, read_table(spark, data_dir, "log_files")
    )


SERVER_LOAD_BY_UTC_HOUR_SQL = f"""
WITH {LOG_CTES},
hourly AS (
    SELECT date_trunc('hour', time - to_minutes(
               (timestamp[22] || '1')::INT * (timestamp[23:24]::INT * 60 + timestamp[25:26]::INT)
           )) AS utc_hour,
           server_name, count(*) AS requests,
           count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
           sum(content_size)::BIGINT AS total_bytes
    FROM requests LEFT JOIN log_files USING (file_id) WHERE time IS NOT NULL GROUP BY ALL
)
SELECT *, requests / sum(requests) OVER (PARTITION BY utc_hour) AS load_share FROM hourly
"""


def monthly_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's peak request rate and 95th-percentile bandwidth."""
    return timeline.monthly_peak_load(read_history(spark, data_dir))


MONTHLY_PEAK_LOAD_SQL = """
WITH peaks AS (
    SELECT date_trunc('month', time)::DATE AS log_month, time AS peak_second,
           count(*) AS peak_requests
    FROM request_history WHERE time IS NOT NULL GROUP BY time
    QUALIFY row_number() OVER (PARTITION BY log_month ORDER BY peak_requests DESC, time) = 1
), slots AS (
    SELECT *, unnest(range(log_month, log_month + INTERVAL 1 MONTH, INTERVAL 5 MINUTE)) AS slot
    FROM peaks
), volumes AS (
    SELECT slots.*, coalesce(sum(content_size), 0)::BIGINT AS bytes
    FROM slots LEFT JOIN request_history ON time_bucket(INTERVAL 5 MINUTE, time) = slot
    GROUP BY ALL
)
SELECT log_month, peak_second, peak_requests, max(bytes) AS max_slot_bytes,
       list(bytes ORDER BY bytes)[ceil(0.95 * count(*))::INT] AS p95_slot_bytes
FROM volumes GROUP BY ALL
"""


def daily_top_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 endpoints by request count for each date."""
    return timeline.daily_top_endpoints(read_history(spark, data_dir))


DAILY_TOP_ENDPOINTS_SQL = """
SELECT log_date,
       (row_number() OVER (PARTITION BY log_date ORDER BY requests DESC, endpoint))::INT
           AS position,
       endpoint, requests, requests / sum(requests) OVER (PARTITION BY log_date) AS day_share
FROM (SELECT time::DATE AS log_date, endpoint, count(*) AS requests
      FROM request_history WHERE time IS NOT NULL GROUP BY ALL)
QUALIFY position <= 10
"""


def monthly_endpoint_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month traffic change per endpoint from history and new raw log lines."""
    history = read_history(spark, data_dir).select("endpoint", "time")
    recent_requests = timed_requests(read_lines(spark, data_dir)).select(
        "endpoint", "time"
    )
    return timeline.monthly_endpoint_change(history.unionByName(recent_requests))


MONTHLY_ENDPOINT_CHANGE_SQL = f"""
WITH {LOG_CTES},
this AS (
    SELECT date_trunc('month', time)::DATE AS log_month, endpoint, count(*) AS n
    FROM (SELECT endpoint, time FROM request_history UNION ALL SELECT endpoint, time FROM requests)
    WHERE time IS NOT NULL GROUP BY ALL
), previous AS (SELECT * REPLACE ((log_month + INTERVAL 1 MONTH)::DATE AS log_month) FROM this)
SELECT log_month, endpoint, coalesce(this.n, 0) AS requests,
       coalesce(previous.n, 0) AS previous_requests, coalesce(this.n, 0) / previous.n - 1 AS growth
FROM this FULL JOIN previous USING (log_month, endpoint)
WHERE log_month IN (SELECT log_month FROM this)
"""
