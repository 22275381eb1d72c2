"""Queries that parse, audit and clean the raw lines of ``access_log``."""

from pyspark.sql import DataFrame, SparkSession

from hitledger.operators import parsing, quality
from hitledger.plans.definitions import LOG_CTES, PARSED_COLUMNS, REQUEST_COLUMNS
from hitledger.sources.tables import read_lines, read_table


def _read_parsed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.parse_access_log(read_lines(spark, data_dir))


def sample_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 15 raw lines for inspection."""
    lines = read_table(spark, data_dir, "access_log").select("line_id", "value")
    return quality.sample_lines(lines, order_by="line_id")


SAMPLE_LINES_SQL = "SELECT line_id, value FROM access_log ORDER BY line_id LIMIT 15"


def extract_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the host from each line."""
    return parsing.extract_host(read_lines(spark, data_dir))


EXTRACT_HOST_SQL = f"WITH {LOG_CTES} SELECT line_id, host FROM parsed"


def extract_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the timestamp string from each line."""
    return parsing.extract_timestamp(read_lines(spark, data_dir))


EXTRACT_TIMESTAMP_SQL = f"WITH {LOG_CTES} SELECT line_id, timestamp FROM parsed"


def extract_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the method, endpoint and protocol from each line."""
    return parsing.extract_request(read_lines(spark, data_dir))


EXTRACT_REQUEST_SQL = (
    f"WITH {LOG_CTES} SELECT line_id, method, endpoint, protocol FROM parsed"
)


def extract_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the status code from each line."""
    return parsing.extract_status(read_lines(spark, data_dir))


EXTRACT_STATUS_SQL = f"WITH {LOG_CTES} SELECT line_id, status FROM parsed"


def extract_content_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the response size from each line."""
    return parsing.extract_content_size(read_lines(spark, data_dir))


EXTRACT_CONTENT_SIZE_SQL = f"WITH {LOG_CTES} SELECT line_id, content_size FROM parsed"


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line into its seven fields."""
    return _read_parsed_log(spark, data_dir)


PARSE_ACCESS_LOG_SQL = f"WITH {LOG_CTES} SELECT line_id, {PARSED_COLUMNS} FROM parsed"


def with_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line and replace the timestamp string with a typed event time."""
    return parsing.with_event_time(_read_parsed_log(spark, data_dir))


WITH_EVENT_TIME_SQL = f"WITH {LOG_CTES} SELECT line_id, {REQUEST_COLUMNS} FROM parsed"


def drop_missing_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop parsed lines with a null status."""
    return parsing.drop_missing_status(_read_parsed_log(spark, data_dir))


DROP_MISSING_STATUS_SQL = f"{PARSE_ACCESS_LOG_SQL} WHERE status IS NOT NULL"


def fill_content_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop parsed lines with a null status and fill null response sizes with 0."""
    return parsing.fill_content_size(drop_missing_status(spark, data_dir))


FILL_CONTENT_SIZE_SQL = (
    f"WITH {LOG_CTES} SELECT line_id, {PARSED_COLUMNS} FROM requests"
)


def clean_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned, typed request table used by all reports."""
    return parsing.clean_access_log(read_lines(spark, data_dir))


CLEAN_ACCESS_LOG_SQL = (
    f"WITH {LOG_CTES} SELECT line_id, {REQUEST_COLUMNS} FROM requests"
)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the parsed log."""
    return quality.table_shape(_read_parsed_log(spark, data_dir).drop("line_id"))


TABLE_SHAPE_SQL = "SELECT count(*) AS n_rows, 7 AS n_columns FROM access_log"


def null_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null lines in the raw log."""
    return quality.null_line_count(read_table(spark, data_dir, "access_log"))


NULL_LINE_COUNT_SQL = (
    "SELECT count(*) AS null_lines FROM access_log WHERE value IS NULL"
)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each column of the parsed log."""
    return quality.null_counts(_read_parsed_log(spark, data_dir).drop("line_id"))


NULL_COUNTS_SQL = f"""
WITH {LOG_CTES} SELECT count(*) - count(COLUMNS(*)) FROM (SELECT {PARSED_COLUMNS} FROM parsed)
"""


def blank_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count empty strings in each string column of the cleaned requests."""
    return quality.blank_counts(clean_access_log(spark, data_dir))


BLANK_COUNTS_SQL = f"""
WITH {LOG_CTES}
SELECT count(*) FILTER (host = '') AS host, count(*) FILTER (method = '') AS method,
       count(*) FILTER (endpoint = '') AS endpoint, count(*) FILTER (protocol = '') AS protocol
FROM requests
"""


def bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parsed lines with a null in any column."""
    return quality.bad_rows(_read_parsed_log(spark, data_dir))


BAD_ROWS_SQL = f"{PARSE_ACCESS_LOG_SQL} WHERE status IS NULL OR content_size IS NULL"


def lines_missing_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw lines that have no status code."""
    lines = read_table(spark, data_dir, "access_log").select("line_id", "value")
    return quality.lines_missing_status(lines)


LINES_MISSING_STATUS_SQL = r"""
SELECT line_id, value FROM access_log WHERE NOT regexp_matches(value, '\s\d{3}\s')
"""


def lines_missing_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw lines that do not end in a byte count."""
    lines = read_table(spark, data_dir, "access_log").select("line_id", "value")
    return quality.lines_missing_size(lines)


LINES_MISSING_SIZE_SQL = r"""
SELECT line_id, value FROM access_log WHERE NOT regexp_matches(value, '\s\d+$')
"""


def parse_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines rejected during cleaning, with any fields that can still be parsed."""
    return quality.parse_rejected_lines(read_lines(spark, data_dir))


PARSE_REJECTED_LINES_SQL = f"""
WITH {LOG_CTES}
SELECT line_id, value, {PARSED_COLUMNS} FROM parsed WHERE value IS NOT NULL AND status IS NULL
"""


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row, column and null counts at each cleaning stage."""
    return quality.missing_value_audit(read_lines(spark, data_dir))


_STAGE_AUDIT_TEMPLATE = """
SELECT '{stage}' AS stage, column_name, (SELECT count(*) FROM {stage}_stage) AS n_rows,
       (count(*) OVER ())::INT AS n_columns, null_count,
       (SELECT count(*) FROM {stage}_stage)
           - (SELECT count(*) FROM {stage}_stage WHERE COLUMNS(*) IS NOT NULL) AS bad_rows
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM {stage}_stage)
      ON COLUMNS(*) INTO NAME column_name VALUE null_count)
"""

MISSING_VALUE_AUDIT_SQL = f"""
WITH {LOG_CTES},
raw_stage AS (SELECT value FROM lines),
parsed_stage AS (SELECT {PARSED_COLUMNS} FROM parsed),
dropped_stage AS (SELECT * FROM parsed_stage WHERE status IS NOT NULL),
filled_stage AS (SELECT {PARSED_COLUMNS} FROM requests)
{_STAGE_AUDIT_TEMPLATE.format(stage="raw")} UNION ALL {_STAGE_AUDIT_TEMPLATE.format(stage="parsed")} UNION ALL
{_STAGE_AUDIT_TEMPLATE.format(stage="dropped")} UNION ALL {_STAGE_AUDIT_TEMPLATE.format(stage="filled")}
"""


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lines within and across files to detect duplicate deliveries."""
    return quality.repeated_lines(read_table(spark, data_dir, "access_log"))


REPEATED_LINES_SQL = """
SELECT min(line_id) AS first_line_id, arg_min(file_id, line_id) AS first_file_id, value,
       count(*) AS copies, count(DISTINCT file_id) AS n_files
FROM access_log WHERE value <> '' GROUP BY value HAVING count(*) > 1
"""


def line_damage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count affected lines and files per parse error type, with an example line ID."""
    return quality.line_damage_report(read_lines(spark, data_dir, "file_id"))


LINE_DAMAGE_REPORT_SQL = f"""
WITH {LOG_CTES},
damaged AS (
    SELECT line_id, file_id, unnest(CASE
        WHEN value IS NULL THEN ['null_line']
        WHEN value = '' THEN ['empty_line']
        WHEN status IS NULL THEN ['no_status']
        ELSE [if(host = '', 'no_host', NULL),
              if(timestamp = '', 'no_timestamp', if(time IS NULL, 'impossible_time', NULL)),
              if(endpoint = '', 'no_request', if(protocol = '', 'no_protocol', NULL)),
              if(status NOT BETWEEN 100 AND 599, 'unknown_status', NULL),
              if(content_size IS NULL AND value NOT LIKE '%-', 'unreadable_size', NULL)]
        END) AS damage
    FROM parsed
)
SELECT damage, count(*) AS n_lines, count(DISTINCT file_id) AS n_files,
       min(line_id) AS first_line_id
FROM damaged WHERE damage IS NOT NULL GROUP BY damage
"""
