"""Input tables, each stored as a Parquet file or folder at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

REQUEST_FIELDS = (
    "host string, method string, endpoint string, protocol string, "
    "status int, content_size bigint, time timestamp_ntz"
)

SCHEMAS = {
    "access_log": "line_id bigint, file_id bigint, value string",
    "log_files": "file_id bigint, file_name string, server_name string, delivered_at timestamp_ntz",
    "log_feed": "message_id bigint, server_name string, shipped_at timestamp_ntz, value string",
    "request_history": f"request_id bigint, {REQUEST_FIELDS}",
    "host_labels": "label_id bigint, host string, is_robot boolean, labelled_at timestamp_ntz",
    "networks": "network_id bigint, cidr string, owner_name string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned request history from previous months."""
    return read_table(spark, data_dir, "request_history")


def read_lines(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Read the raw ``access_log`` lines with ``line_id`` and any ``extra_columns``."""
    return read_table(spark, data_dir, "access_log").select(
        "line_id", *extra_columns, "value"
    )
