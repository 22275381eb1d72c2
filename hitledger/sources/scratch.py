"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from hitledger.sources.folders import Folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder in the shared checkpoint directory, deleted on application exit."""
    return Folder(spark, _shared_folder(spark)).temporary_child(prefix)


def temporary_folder(spark: SparkSession, prefix: str) -> AbstractContextManager[str]:
    """Like ``create_scratch_folder``, but delete the folder on context exit."""
    return Folder(spark, _shared_folder(spark)).short_lived_child(prefix)


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Eagerly write ``rows`` to Parquet in the shared checkpoint directory and read them back.

    This truncates the lineage, survives executor loss, and gives Spark accurate size
    statistics for choosing a join strategy. Filters on the ``partition_by`` column
    benefit from partition pruning.
    """
    spark = rows.sparkSession
    return _write_and_read(
        spark, rows, create_scratch_folder(spark, "stage"), partition_by
    )


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but clean up on context exit. Intended for jobs that run repeatedly."""
    with temporary_folder(spark, "stage") as path:
        yield _write_and_read(spark, rows, path)


@contextmanager
def staged_in_buckets(rows: DataFrame, key: str, buckets: int) -> Iterator[DataFrame]:
    """Like ``staged``, but bucket by ``key`` so that grouping by it avoids a shuffle.

    Each task writes one file per bucket it has rows for, so input partitions should hold few keys.
    Bucketing metadata lives in the catalog, so a unique table is registered until context exit.
    """
    spark = rows.sparkSession
    table_name = f"hitledger_stage_{uuid.uuid4().hex}"
    buckets = min(
        buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    with temporary_folder(spark, "stage") as path:
        try:
            rows.write.bucketBy(buckets, key).saveAsTable(
                table_name, "parquet", path=path
            )
            yield spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class Workspace(ExitStack):
    """A context manager that deletes its intermediate tables on exit."""

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` and retain the result until the workspace is closed."""
        return self.enter_context(staged(rows.sparkSession, rows))

    def supersede(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, then delete all earlier tables. Useful in iterative algorithms."""
        with self.pop_all():
            return self.keep(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` and unpersist on context exit. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_read(
    spark: SparkSession, rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    rows.write.parquet(path, mode="append", partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()
