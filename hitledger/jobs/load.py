"""Load a folder of log files into a request table partitioned by date."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from hitledger.functions import clock
from hitledger.functions import requests as R
from hitledger.operators import parsing
from hitledger.settings import clone_session
from hitledger.sources.logfiles import list_log_files, scan_for_parsing, scan_log_lines
from hitledger.sources.store import Snapshot, Store, Table
from hitledger.sources.tables import REQUEST_FIELDS

REQUESTS = Table(
    "requests",
    f"{REQUEST_FIELDS}, source_id bigint, log_date date",
    partition_by="log_date",
)
QUARANTINE = Table("quarantine", "value string, source_id bigint")
LOADED_FILES = Table("loaded_files", "source_id bigint, log_date date, n_rows bigint")


class RowCountMismatchError(RuntimeError):
    """Raised when the stored row count does not match the source line count."""


def load_request_table(store: Store, folder: str, pattern: str = "*.gz") -> None:
    """Recursively load the log files in ``folder`` into the request and quarantine tables.

    Reloading a file from the same path replaces its existing rows. Rows from other files are
    preserved regardless of date. Requests without a timestamp go to the null date partition,
    and lines without a status are quarantined. The load is committed only if at least one file
    matches and the stored row count equals the source line count.
    """
    files = _list_matching_files(store, folder, pattern)
    # Clone the session: once it has observed a query, it cannot serialize MLlib training summaries.
    lines = scan_for_parsing(clone_session(store.spark), folder, pattern, files)
    observation = Observation()
    parsed = parsing.with_clean_fields(
        lines.observe(observation, count("*").alias("lines"))
    )
    with store.change() as tables:
        _delete_file_rows(tables, files)
        baseline = tables.copy()
        tables.split(
            parsed.select("*", clock.log_date()), R.has_status(), REQUESTS, QUARANTINE
        )
        tables.append(LOADED_FILES, _count_rows_per_file(tables.since(baseline)))
        n_stored = (
            tables.since(baseline).read(LOADED_FILES).agg(F.sum("n_rows")).first()[0]
            or 0
        )
        # Retried tasks are double-counted in the observation, so recount to confirm a mismatch.
        if n_stored != observation.get.get("lines"):
            n_lines = scan_log_lines(store.spark, folder, pattern).count()
            if n_stored != n_lines:
                raise RowCountMismatchError(
                    f"{folder} has {n_lines} lines, but {n_stored} were stored"
                )


def reload_dates(
    store: Store, folder: str, dates: Collection[date], pattern: str = "*.gz"
) -> None:
    """Reload files like ``load_request_table``, but only their requests on the given dates."""
    files = _list_matching_files(store, folder, pattern)
    requests = parsing.timed_requests(
        scan_for_parsing(store.spark, folder, pattern, files)
    )
    to_reload = requests.select("*", clock.log_date()).where(
        col("log_date").isin(*dates)
    )
    with store.change() as tables:
        tables.replace(
            REQUESTS, _exclude_files(tables.read(REQUESTS, dates), files), dates
        )
        baseline = tables.copy()
        tables.append(REQUESTS, to_reload)
        row_counts = _count_rows_per_file(tables.since(baseline))
        tables.upsert(LOADED_FILES, row_counts, ["source_id", "log_date"])


def summarise_load(store: Store) -> DataFrame:
    """Return the row count and total bytes per date, plus the number of quarantined lines."""
    tables = store.snapshot()
    n_rows = count("*").alias("n_rows")
    requests = tables.read(REQUESTS).groupBy(
        lit("requests").alias("target"), "log_date"
    )
    quarantine = tables.read(QUARANTINE).agg(
        lit("quarantine"), lit(None), n_rows, lit(0)
    )
    return requests.agg(n_rows, R.total_bytes()).union(quarantine)


def _list_matching_files(store: Store, folder: str, pattern: str) -> DataFrame:
    files = list_log_files(store.spark, folder, pattern)
    if files.isEmpty():
        raise FileNotFoundError(f"No file in {folder} matches {pattern}")
    return files


def _exclude_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    return rows.join(files, "source_id", "left_anti")


def _delete_file_rows(tables: Snapshot, files: DataFrame) -> None:
    """Delete the rows loaded from ``files``, rewriting only the affected date partitions."""
    if not tables.folders(LOADED_FILES):
        return
    prior_loads = tables.read(LOADED_FILES).join(files, "source_id", "left_semi")
    if dates := [
        row.log_date for row in prior_loads.select("log_date").distinct().collect()
    ]:
        tables.replace(
            REQUESTS, _exclude_files(tables.read(REQUESTS, dates), files), dates
        )
        for table in (QUARANTINE, LOADED_FILES):
            tables.replace(table, _exclude_files(tables.read(table), files))


def _count_rows_per_file(tables: Snapshot) -> DataFrame:
    rows = tables.read(REQUESTS).unionByName(
        tables.read(QUARANTINE), allowMissingColumns=True
    )
    return rows.groupBy("source_id", "log_date").agg(count("*").alias("n_rows"))
