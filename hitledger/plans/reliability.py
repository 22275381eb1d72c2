"""Site reliability and abuse detection queries."""

from pyspark.sql import DataFrame, SparkSession

from hitledger.operators import abuse, redirects, reliability
from hitledger.operators.parsing import timed_requests
from hitledger.plans.definitions import ATTRIBUTABLE_CTE, LOG_CTES
from hitledger.sources.tables import read_history, read_lines


def endpoint_availability_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the present and missing periods of endpoints whose availability changed."""
    return reliability.endpoint_availability_periods(read_history(spark, data_dir))


ENDPOINT_AVAILABILITY_PERIODS_SQL = """
WITH checks AS (
    SELECT *, if(status = 404, 'missing', 'present') AS state,
           state IS DISTINCT FROM lag(state) OVER (PARTITION BY endpoint ORDER BY time, request_id)
               AS starts
    FROM request_history WHERE time IS NOT NULL AND endpoint <> '' AND status IN (200, 304, 404)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY endpoint ORDER BY time, request_id)
                  AS period_number
    FROM checks
)
SELECT endpoint, period_number, state, min(time) AS first_time, max(time) AS last_time,
       lead(min(time)) OVER (PARTITION BY endpoint ORDER BY period_number) AS next_change,
       count(*) AS requests
FROM numbered GROUP BY endpoint, period_number, state
QUALIFY count(*) OVER (PARTITION BY endpoint) > 1
"""


def not_found_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest valid path as a redirect for each mistyped path."""
    return redirects.not_found_suggestions(read_history(spark, data_dir))


def not_found_spike_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count 404s per hour and flag spikes against the preceding week's baseline."""
    return reliability.not_found_spike_hours(read_history(spark, data_dir))


NOT_FOUND_SPIKE_HOURS_SQL = """
WITH hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(time)), max(time), INTERVAL 1 HOUR))
               AS hour_start
    FROM request_history
), series AS (
    SELECT hour_start, count(*) FILTER (status = 404) AS not_found
    FROM hours LEFT JOIN request_history ON date_trunc('hour', time) = hour_start
    GROUP BY hour_start
)
SELECT *, avg(not_found) OVER week AS baseline_mean,
       stddev_samp(not_found) OVER week AS baseline_stddev,
       not_found >= 5 AND not_found > baseline_mean + 3 * baseline_stddev AS is_spike
FROM series WINDOW week AS (ORDER BY hour_start ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER week = 168
"""


def server_error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group server error bursts into incidents with start, end and affected host count."""
    return reliability.server_error_incidents(read_history(spark, data_dir))


SERVER_ERROR_INCIDENTS_SQL = """
WITH slotted AS (
    SELECT host, time_bucket(INTERVAL 10 MINUTE, time) AS slot, status // 100 = 5 AS failed
    FROM request_history WHERE time IS NOT NULL
), bad AS (
    SELECT slot, epoch(slot) - 600 * row_number() OVER (ORDER BY slot) AS run
    FROM slotted GROUP BY slot HAVING count_if(failed) >= 2 AND count_if(failed) * 5 >= count(*)
)
SELECT min(slot) AS incident_start, max(slot) + INTERVAL 10 MINUTE AS incident_end,
       count(*) AS requests, count(*) FILTER (failed) AS server_errors,
       count(DISTINCT host) FILTER (failed) AS affected_hosts
FROM slotted JOIN bad USING (slot) GROUP BY run
"""


def logging_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find site-wide gaps in which no requests were logged."""
    return reliability.logging_gaps(read_history(spark, data_dir))


LOGGING_GAPS_SQL = """
SELECT lag(time) OVER (ORDER BY time) AS gap_start, time AS gap_end,
       date_diff('second', gap_start, gap_end) AS gap_seconds
FROM request_history WHERE time IS NOT NULL QUALIFY gap_seconds > 600
"""


def probing_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hosts that scan the site for nonexistent files, by date."""
    return abuse.probing_hosts(timed_requests(read_lines(spark, data_dir)))


PROBING_HOSTS_SQL = f"""
WITH {LOG_CTES}
SELECT host, time::DATE AS log_date, count(*) AS requests,
       count(*) FILTER (status = 404) AS not_found,
       count(DISTINCT endpoint) FILTER (status = 404) AS missing_endpoints,
       min(time) FILTER (status = 404) AS first_time, max(time) FILTER (status = 404) AS last_time
FROM requests WHERE time IS NOT NULL AND host <> ''
GROUP BY host, log_date HAVING missing_endpoints >= 5 AND not_found * 2 >= count(*)
"""


def probing_host_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group scanning hosts into campaigns by the missing files they probe for."""
    return abuse.probing_host_groups(read_history(spark, data_dir))


def host_peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's peak requests per minute and its request count over the rate limit."""
    return abuse.host_peak_rates(read_history(spark, data_dir))


HOST_PEAK_RATES_SQL = f"""
WITH {ATTRIBUTABLE_CTE},
loaded AS (
    SELECT host, time,
           count(*) OVER (PARTITION BY host ORDER BY time RANGE INTERVAL 59 SECOND PRECEDING) AS n
    FROM attributable
)
SELECT host, count(*) AS requests, max(n) AS peak_load,
       first(time ORDER BY n DESC, time) AS peak_time, count(*) FILTER (n > 20) AS over_limit
FROM loaded GROUP BY host
"""


def periodic_pollers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hosts that poll an endpoint at a fixed interval, such as uptime monitors."""
    return abuse.periodic_pollers(read_history(spark, data_dir))


PERIODIC_POLLERS_SQL = f"""
WITH {ATTRIBUTABLE_CTE},
spaced AS (
    SELECT host, endpoint, date_diff('second', lag(time) OVER same, time) AS seconds
    FROM attributable WINDOW same AS (PARTITION BY host, endpoint ORDER BY time)
),
periods AS (
    SELECT host, endpoint, quantile_disc(seconds, 0.5) AS period_seconds
    FROM spaced WHERE seconds > 0 GROUP BY ALL
)
SELECT host, endpoint, period_seconds,
       count(*) FILTER (abs(seconds - period_seconds) * 10 <= period_seconds) AS on_schedule,
       count(seconds) AS intervals
FROM spaced JOIN periods USING (host, endpoint)
GROUP BY ALL HAVING on_schedule >= 20 AND on_schedule * 2 >= intervals
"""
