"""Attach grand and group totals to rows without shuffling those rows to a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

_NUM_SALT_BUCKETS = 1024


def grand_total(df: DataFrame, column: str) -> Column:
    """Return a column's sum as a scalar subquery. This rereads ``df``, so materialize it first."""
    return df.agg(F.sum(col(column).cast("decimal(38, 0)")).cast("double")).scalar()


def with_group_totals(
    df: DataFrame, key: str, salt_by: str, **totals: str
) -> DataFrame:
    """Add sums per ``key`` to each row; ``totals`` maps output names to input columns.

    Groups are salted by ``salt_by``, a column that varies within each group, so only the partial
    sums, one per salt, are combined in a single task. ``df`` is read twice.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(salt_by), lit(_NUM_SALT_BUCKETS)))
    key_window = Window.partitionBy(key)
    sums = [
        F.sum(F.sum(column)).over(key_window).alias(name)
        for name, column in totals.items()
    ]
    return salted.join(salted.groupBy(key, "_salt").agg(*sums), [key, "_salt"]).drop(
        "_salt"
    )
