"""Top-k selection. Ties are broken by the lowest key, so results are deterministic."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, struct


def most_frequent(df: DataFrame, key: str, k: int) -> DataFrame:
    """Return the ``k`` most frequent values of ``key`` with their ``count``, highest first."""
    return df.groupBy(key).count().orderBy(desc("count"), key).limit(k)


def top_k(df: DataFrame, order: list[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order``, assigning ``position`` after the limit."""
    position = row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).withColumn("position", position)


def top_k_per_group(
    df: DataFrame, group_cols: list[str], order: list[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order``, with their ``position``.

    For ``k`` up to 1000, Spark also applies the limit before the shuffle, so a group's task
    receives at most ``k`` rows from each upstream task, regardless of group size.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("position", position).where(col("position") <= k)


def arg_max(value_col: str, weight_col: str) -> Column:
    """Build an aggregate that returns ``value_col`` from the row with the largest ``weight_col``."""
    return F.min(struct(-col(weight_col), value_col))[value_col]
