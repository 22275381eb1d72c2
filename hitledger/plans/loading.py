"""Queries that run a batch job end to end in a temporary store and summarise the result."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hitledger.jobs import (
    analysis,
    daily_totals,
    deliveries,
    load,
    quality_gate,
    retention,
)
from hitledger.operators.parsing import timed_requests
from hitledger.operators.series import with_time_partition
from hitledger.plans import reports
from hitledger.plans.definitions import LOG_CTES
from hitledger.sources import logfiles
from hitledger.sources.folders import Folder
from hitledger.sources.scratch import create_scratch_folder
from hitledger.sources.store import Store
from hitledger.sources.tables import read_history, read_lines, read_table

RETENTION_CUTOFF = datetime(2024, 2, 1)


def _export_log(spark: SparkSession, data_dir: str) -> str:
    """Export ``access_log`` to a new folder: one gzip file per delivery and a provenance note."""
    folder = create_scratch_folder(spark, "logs")
    logfiles.write_log_files(
        read_table(spark, data_dir, "access_log"), folder, "file_id"
    )
    Folder(spark, folder).create_text(
        "notes.txt", f"Exported from access_log in {data_dir}\n"
    )
    return folder


def scan_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a folder of gzipped log files, one per delivery, into a single DataFrame of lines."""
    return logfiles.scan_log_lines(spark, _export_log(spark, data_dir))


SCAN_LOG_LINES_SQL = "SELECT value FROM access_log WHERE value IS NOT NULL"


def full_log_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all standard reports from gzipped log files."""
    return analysis.analyse_logs(spark, _export_log(spark, data_dir)).reports


FULL_LOG_ANALYSIS_SQL = f"""
SELECT 'content_size' AS report, summary AS item, content_size AS amount
          FROM ({reports.DESCRIBE_CONTENT_SIZE_SQL})
UNION ALL SELECT 'status', status::TEXT, count FROM ({reports.STATUS_FREQUENCY_SQL})
UNION ALL SELECT 'top_hosts', * FROM ({reports.TOP_HOSTS_SQL})
UNION ALL SELECT 'top_endpoints', * FROM ({reports.TOP_ENDPOINTS_SQL})
UNION ALL SELECT 'top_error_endpoints', * FROM ({reports.TOP_ERROR_ENDPOINTS_SQL})
UNION ALL SELECT 'unique_hosts', 'all', * FROM ({reports.UNIQUE_HOSTS_SQL})
UNION ALL SELECT 'daily_hosts', day::TEXT, total_hosts FROM ({reports.DAILY_UNIQUE_HOSTS_SQL})
UNION ALL SELECT 'daily_avg_reqs', day::TEXT, avg_reqs FROM ({reports.DAILY_REQUESTS_PER_HOST_SQL})
UNION ALL SELECT 'not_found_total', 'all', * FROM ({reports.NOT_FOUND_COUNT_SQL})
UNION ALL SELECT 'not_found_endpoints', * FROM ({reports.TOP_NOT_FOUND_ENDPOINTS_SQL})
UNION ALL SELECT 'not_found_hosts', * FROM ({reports.TOP_NOT_FOUND_HOSTS_SQL})
UNION ALL SELECT 'not_found_by_day', day::TEXT, count FROM ({reports.NOT_FOUND_BY_DAY_SQL})
UNION ALL SELECT 'not_found_top_days', day::TEXT, count FROM ({reports.TOP_NOT_FOUND_DAYS_SQL})
UNION ALL SELECT 'not_found_by_hour', hour::TEXT, count FROM ({reports.NOT_FOUND_BY_HOUR_SQL})
"""


def load_request_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load gzipped logs into a date-partitioned request table, quarantining invalid lines."""
    store = Store.temporary(spark)
    folder = _export_log(spark, data_dir)
    # An empty log exports no log files, and the load fails on a folder without any.
    if Folder(spark, folder).last_matching("file_id=*"):
        load.load_request_table(store, folder)
    return load.summarise_load(store)


LOAD_REQUEST_TABLE_SQL = f"""
WITH {LOG_CTES}
SELECT 'requests' AS target, time::DATE AS log_date, count(*) AS n_rows,
       sum(content_size)::BIGINT AS total_bytes
FROM requests GROUP BY log_date
UNION ALL SELECT 'quarantine', NULL, count(value), 0 FROM parsed WHERE status IS NULL
"""


def incremental_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deliveries in two incremental runs, in arrival order, and summarise stored files."""
    store = Store.temporary(spark)
    lines = read_lines(spark, data_dir, "file_id")
    files = with_time_partition(
        read_table(spark, data_dir, "log_files"), "delivered_at", 2
    )
    for run in range(2):
        deliveries.load_new_deliveries(store, files.where(files["part"] <= run), lines)
    return deliveries.summarise_stored_files(store)


INCREMENTAL_FILE_LOAD_SQL = f"""
WITH {LOG_CTES},
latest AS (
    SELECT file_name, file_id FROM log_files WHERE file_name LIKE '%.gz'
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY delivered_at DESC, file_id DESC) = 1
)
SELECT file_name, file_id, count(status) AS requests, count(*) FILTER (status = 404) AS not_found,
       coalesce(sum(content_size), 0)::BIGINT AS total_bytes,
       min(time) AS first_time, max(time) AS last_time
FROM latest LEFT JOIN requests USING (file_id) GROUP BY file_name, file_id
"""


def upsert_daily_endpoint_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily endpoint totals from new raw lines into the historical totals."""
    store = Store.temporary(spark)
    daily_totals.add_batch(store, read_history(spark, data_dir), "request_history")
    daily_totals.add_batch(
        store, timed_requests(read_lines(spark, data_dir)), "access_log"
    )
    return daily_totals.get_totals_with_merge_outcome(store, "access_log")


UPSERT_DAILY_ENDPOINT_TOTALS_SQL = f"""
WITH {LOG_CTES}
SELECT time::DATE AS log_date, endpoint, count(*) AS requests,
       count(*) FILTER (status = 404) AS not_found, sum(content_size)::BIGINT AS total_bytes,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
            ELSE 'kept' END AS outcome
FROM (SELECT time, endpoint, status, content_size, false AS is_new FROM request_history
      UNION ALL SELECT time, endpoint, status, content_size, true FROM requests)
WHERE time IS NOT NULL GROUP BY log_date, endpoint
"""


def file_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file, rejecting those with too many malformed lines."""
    store = Store.temporary(spark)
    lines = read_lines(spark, data_dir, "file_id")
    quality_gate.validate_files(store, read_table(spark, data_dir, "log_files"), lines)
    return store.read(quality_gate.FILE_VALIDATION_RESULTS)


FILE_QUALITY_GATE_SQL = f"""
WITH {LOG_CTES}
SELECT file_id, file_name, count(line_id) AS n_lines, n_lines - count(status) AS no_status,
       count(status) FILTER (time IS NULL) AS no_time,
       count(status) FILTER (endpoint = '') AS no_endpoint,
       no_status + count(status) FILTER (time IS NULL OR endpoint = '') AS faulty,
       CASE WHEN n_lines = 0 THEN 'empty' WHEN faulty * 20 > n_lines THEN 'rejected'
            ELSE 'accepted' END AS verdict
FROM log_files FULL JOIN parsed USING (file_id) GROUP BY file_id, file_name
"""


def expire_old_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire old requests and summarise the retained history and its hourly archive."""
    store = Store.temporary(spark)
    retention.store_history(store, read_history(spark, data_dir))
    retention.expire_requests(store, RETENTION_CUTOFF)
    return retention.summarise_retention(store)


EXPIRE_OLD_REQUESTS_SQL = f"""
SELECT if(time < TIMESTAMP '{RETENTION_CUTOFF}', 'archive', 'detail') AS store,
       date_trunc('hour', time) AS hour_start, status, count(*) AS requests,
       sum(content_size)::BIGINT AS total_bytes
FROM request_history GROUP BY ALL
"""
