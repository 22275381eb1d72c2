"""Corpus table readers and column expressions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    explode,
    least,
    lit,
    sequence,
    sha2,
    struct,
    to_json,
)

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

_COPIES_PER_ARRAY = 65_536


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, whose columns are listed in ``DOCUMENT_COLUMNS``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table: ``quality`` and ``toxic`` (0 or 1) for some ``doc_id`` values."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(column, lit(""))


def text_sha256(column: Column | str = "text") -> Column:
    """Return the lowercase SHA-256 hex digest of the UTF-8 encoded text."""
    return sha2(text_or_empty(column), 256)


def in_fold(fold: int, folds: int) -> Column:
    """Check whether ``crc32(string(doc_id)) % folds`` equals ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row by its ``count_column`` value, adding a zero-based ``copy`` index."""
    last_index = col(count_column) - 1
    chunk_starts = sequence(lit(0), last_index, lit(_COPIES_PER_ARRAY))
    indices = sequence("copy", least(last_index, col("copy") + _COPIES_PER_ARRAY - 1))
    return df.withColumn("copy", explode(chunk_starts)).withColumn(
        "copy", explode(indices)
    )


def select_documents(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per (``doc_id``, ``text_sha256``) pair in ``selected_keys``.

    Ties are broken by keeping the row whose non-text columns sort first as JSON.
    """

    def build_join_key(digest: Column) -> Column:
        return concat_ws(":", col("doc_id").cast("string"), digest).alias("key")

    tiebreaker = to_json(col("row").dropFields("text"))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
    return (
        docs.select(build_join_key(text_sha256()), struct("*").alias("row"))
        .join(
            selected_keys.select(build_join_key(col("text_sha256"))), "key", "left_semi"
        )
        .withColumn("place", row_number)
        .where("place = 1")
        .select("row.*")
    )
