"""Queries for host activity, sessions and retention."""

from pyspark.sql import DataFrame, SparkSession

from hitledger.operators import audience, sessions
from hitledger.plans.definitions import ATTRIBUTABLE_CTE
from hitledger.sources.tables import read_history


def host_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise request activity per host."""
    return audience.host_profiles(read_history(spark, data_dir))


HOST_PROFILES_SQL = """
SELECT host, count(*) AS requests, count(DISTINCT endpoint) AS endpoints,
       count(*) FILTER (status <> 200) AS errors, count(*) FILTER (status = 404) AS not_found,
       sum(content_size)::BIGINT AS total_bytes,
       first(endpoint ORDER BY uses DESC, endpoint) AS top_endpoint,
       min(time) AS first_seen, max(time) AS last_seen, count(DISTINCT time::DATE) AS active_dates
FROM (SELECT *, count(*) OVER (PARTITION BY host, endpoint) AS uses FROM request_history)
GROUP BY host
"""


def new_and_returning_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and returning hosts and their requests per date."""
    return audience.new_and_returning_hosts(read_history(spark, data_dir))


NEW_AND_RETURNING_HOSTS_SQL = f"""
WITH {ATTRIBUTABLE_CTE}
SELECT log_date, count(DISTINCT host) FILTER (is_new) AS new_hosts,
       count(DISTINCT host) FILTER (NOT is_new) AS returning_hosts,
       count(*) FILTER (is_new) AS new_requests, count(*) FILTER (NOT is_new) AS returning_requests
FROM (SELECT *, log_date = min(log_date) OVER (PARTITION BY host) AS is_new FROM attributable)
GROUP BY log_date
"""


def weekly_host_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute host retention by weekly cohort."""
    return audience.weekly_host_retention(read_history(spark, data_dir))


WEEKLY_HOST_RETENTION_SQL = f"""
WITH {ATTRIBUTABLE_CTE},
cohorts AS (
    SELECT host, date_trunc('week', min(time))::DATE AS cohort_week,
           count(*) OVER (PARTITION BY cohort_week) AS cohort_hosts
    FROM attributable GROUP BY host
)
SELECT cohort_week, ((log_date - cohort_week) // 7)::INT AS weeks_later, cohort_hosts,
       count(DISTINCT host) AS active_hosts, active_hosts / cohort_hosts AS retention
FROM attributable JOIN cohorts USING (host) GROUP BY cohort_week, weeks_later, cohort_hosts
"""


def rolling_unique_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct host counts per date over trailing 1-, 7- and 30-day windows."""
    return audience.rolling_unique_hosts(read_history(spark, data_dir))


ROLLING_UNIQUE_HOSTS_SQL = f"""
WITH {ATTRIBUTABLE_CTE},
active AS (SELECT DISTINCT host, log_date AS seen FROM attributable),
calendar AS (
    SELECT unnest(generate_series(min(seen), max(seen), INTERVAL 1 DAY))::DATE AS log_date
    FROM active
)
SELECT log_date, count(DISTINCT host) FILTER (seen = log_date) AS hosts_1d,
       count(DISTINCT host) FILTER (seen > log_date - 7) AS hosts_7d,
       count(DISTINCT host) AS hosts_30d
FROM calendar LEFT JOIN active ON seen BETWEEN log_date - 29 AND log_date GROUP BY log_date
"""


def host_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each host's requests into sessions with a 30-minute inactivity timeout."""
    return sessions.host_sessions(read_history(spark, data_dir))


HOST_SESSIONS_SQL = f"""
WITH {ATTRIBUTABLE_CTE},
marked AS (
    SELECT *, if(time - lag(time) OVER (PARTITION BY host ORDER BY time) <= INTERVAL 1800 SECOND,
                 0, 1) AS starts
    FROM attributable
), numbered AS (
    SELECT *, (sum(starts) OVER (PARTITION BY host ORDER BY time))::BIGINT AS session_number
    FROM marked
)
SELECT host, session_number, min(time) AS session_start, max(time) AS session_end,
       count(*) AS requests, count(DISTINCT endpoint) AS endpoints,
       count(*) FILTER (status = 404) AS not_found, sum(content_size)::BIGINT AS total_bytes
FROM numbered GROUP BY host, session_number
"""


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent sessions per date, for sizing session stores."""
    return sessions.peak_concurrent_sessions(read_history(spark, data_dir))


PEAK_CONCURRENT_SESSIONS_SQL = f"""
WITH visits AS ({HOST_SESSIONS_SQL}),
moments AS (
    SELECT session_start AS time FROM visits
    UNION SELECT unnest(generate_series(session_start::DATE, session_end::DATE, INTERVAL 1 DAY))
          FROM visits
),
loads AS (
    SELECT time, count(*) AS going_on, count(*) FILTER (session_start = time) AS started
    FROM moments JOIN visits ON time BETWEEN session_start AND session_end
    GROUP BY time
)
SELECT time::DATE AS log_date, sum(started)::BIGINT AS sessions, max(going_on) AS peak_sessions,
       first(time ORDER BY going_on DESC, time) AS peak_time
FROM loads GROUP BY log_date
"""


def sample_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all requests for a deterministic 10% sample of hosts."""
    return audience.sample_hosts(read_history(spark, data_dir))
