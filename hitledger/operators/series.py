"""Time series indexed by integer period, such as days or hours since the Unix epoch."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    least,
    lit,
    percentile_approx,
    sequence,
)
from pyspark.sql.types import DoubleType, LongType

from hitledger.functions import clock
from hitledger.functions.arrays import constant_array, bucket_index

# Number of periods that one task generates, or evaluates a window over, at a time.
_BLOCK_SIZE = 10_000


def explode_range(df: DataFrame, name: str, first: Column, last: Column) -> DataFrame:
    """Repeat each row per integer from ``first`` to ``last``, splitting long ranges across tasks."""
    block_start = col(name)
    return (
        df.withColumn(name, explode(sequence(first, last, lit(_BLOCK_SIZE))))
        .repartition(*df.columns, name)
        .withColumn(
            name,
            explode(sequence(block_start, least(block_start + _BLOCK_SIZE - 1, last))),
        )
    )


def build_period_spine(series: DataFrame, period_col: str) -> DataFrame:
    """Return every period from the first to the last in the series, or no rows if it is empty."""
    bounds = series.agg(
        F.min(period_col).alias("first"), F.max(period_col).alias("last")
    )
    return explode_range(bounds, period_col, col("first"), col("last")).select(
        period_col
    )


def fill_gaps(series: DataFrame, period_col: str) -> DataFrame:
    """Add a zero-filled row for each missing period within the series."""
    return (
        build_period_spine(series, period_col)
        .join(series, period_col, "left")
        .fillna(0)
    )


def with_trailing_windows(
    series: DataFrame,
    keys: list[str],
    period_col: str,
    lookback: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add window columns that use at most ``lookback`` preceding periods of each key's series.

    The series is split into overlapping blocks, each including the previous ``lookback`` periods,
    so a window partition is limited to one block regardless of the length of the series.
    """
    row_block = floor(col(period_col) / _BLOCK_SIZE)
    last_block = floor((col(period_col) + lookback) / _BLOCK_SIZE)
    return (
        series.withColumn("_block", explode(sequence(row_block, last_block)))
        .withColumns(
            build_columns(Window.partitionBy(*keys, "_block").orderBy(period_col))
        )
        .where(col("_block") == row_block)
        .drop("_block")
    )


def with_time_partition(df: DataFrame, time_col: str, num_partitions: int) -> DataFrame:
    """Add a zero-based ``part`` column that splits rows into time ranges of similar row count."""
    seconds = clock.to_epoch_seconds(time_col)
    quantiles = constant_array(
        [index / num_partitions for index in range(num_partitions)], DoubleType()
    )
    lower_bounds = df.agg(percentile_approx(seconds, quantiles)).first()[0] or []
    return df.withColumn("part", bucket_index(seconds, lower_bounds[1:], LongType()))
