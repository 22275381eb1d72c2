"""DuckDB common table expressions (CTEs) shared by the reference SQL queries."""

_PARSED_CTE = r"""
parsed AS (
    SELECT *,
           CASE WHEN timestamp[4:6] IN ('Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun',
                                        'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec')
                THEN try_strptime(timestamp[1:20], '%d/%b/%Y:%H:%M:%S') END AS time
    FROM (
        SELECT *,
               regexp_extract(value, '^(\S+\.\S{2,})\s', 1) AS host,
               regexp_extract(value, '\[(\d\d/\w{3}/\d{4}(?::\d\d){3} [+-]\d{4})\]', 1)
                   AS timestamp,
               regexp_extract(value, '"(\S+)\s(\S+)\s*(\S*)"', 1) AS method,
               regexp_extract(value, '"(\S+)\s(\S+)\s*(\S*)"', 2) AS endpoint,
               regexp_extract(value, '"(\S+)\s(\S+)\s*(\S*)"', 3) AS protocol,
               TRY_CAST(regexp_extract(value, '\s(\d{3})\s', 1) AS INT) AS status,
               TRY_CAST(regexp_extract(value, '\s(\d+)$', 1) AS BIGINT) AS content_size
        FROM lines
    )
)"""

_REQUESTS_CTE = """
requests AS (
    SELECT * REPLACE (coalesce(content_size, 0) AS content_size)
    FROM parsed WHERE status IS NOT NULL
)"""

# The "lines", "parsed" and "requests" CTEs over the delivered log files.
LOG_CTES = f"lines AS (SELECT * FROM access_log), {_PARSED_CTE}, {_REQUESTS_CTE}"

# The same CTEs over the deduplicated live feed, plus "on_time": requests shipped within an hour.
FEED_CTES = f"""
lines AS (SELECT DISTINCT * FROM log_feed), {_PARSED_CTE}, {_REQUESTS_CTE},
on_time AS (
    SELECT * FROM requests
    WHERE time BETWEEN shipped_at - INTERVAL 1 HOUR AND shipped_at + INTERVAL 1 HOUR
)"""

# Historical requests with a non-empty host and a non-null event time.
ATTRIBUTABLE_CTE = """
attributable AS (
    SELECT *, time::DATE AS log_date FROM request_history WHERE time IS NOT NULL AND host <> ''
)"""

# Attributable page views, each with the host's previous and next page in the same session.
PAGE_VIEW_CTES = f"""{ATTRIBUTABLE_CTE},
views AS (
    SELECT request_id, host, time, log_date, endpoint AS page,
           CASE WHEN time - lag(time) OVER by_host <= INTERVAL 1800 SECOND
                THEN lag(endpoint) OVER by_host END AS previous_page,
           CASE WHEN lead(time) OVER by_host - time <= INTERVAL 1800 SECOND
                THEN lead(endpoint) OVER by_host END AS next_page,
           date_diff('second', time, lead(time) OVER by_host) AS seconds
    FROM attributable
    WHERE status IN (200, 304) AND (endpoint LIKE '%/' OR endpoint LIKE '%.html')
    WINDOW by_host AS (PARTITION BY host ORDER BY time, request_id)
)"""

PARSED_COLUMNS = "host, timestamp, method, endpoint, protocol, status, content_size"
REQUEST_COLUMNS = "host, method, endpoint, protocol, status, content_size, time"
