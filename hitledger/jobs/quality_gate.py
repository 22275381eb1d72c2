"""Reject incoming log files whose parse error rate exceeds a threshold."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from hitledger.operators.quality import count_parse_errors_by_file
from hitledger.sources.store import Store, Table
from hitledger.sources.tables import SCHEMAS

FILE_VALIDATION_RESULTS = Table(
    "file_verdicts",
    "file_id bigint, file_name string, n_lines bigint, no_status bigint, no_time bigint, "
    "no_endpoint bigint, faulty bigint, verdict string",
)
REJECTED_LINES = Table("rejected_lines", SCHEMAS["access_log"])


def validate_files(
    store: Store, files: DataFrame, lines: DataFrame, max_error_percent: int = 5
) -> None:
    """Write a validation result per file in either input, and all lines of rejected files."""
    validation_status = (
        when(col("n_lines") == 0, "empty")
        .when(col("faulty") * 100 > col("n_lines") * max_error_percent, "rejected")
        .otherwise("accepted")
    )
    error_counts = files.select("file_id", "file_name").join(
        count_parse_errors_by_file(lines), "file_id", "full"
    )
    with store.change() as tables:
        tables.replace(
            FILE_VALIDATION_RESULTS,
            error_counts.fillna(0).withColumn("verdict", validation_status),
        )
        rejected_files = tables.read(FILE_VALIDATION_RESULTS).where(
            col("verdict") == "rejected"
        )
        tables.replace(
            REJECTED_LINES, lines.join(rejected_files, "file_id", "left_semi")
        )
