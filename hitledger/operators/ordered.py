"""Skew-resistant ordered window functions.

``Window.partitionBy(key)`` sends all rows of a key to one task, and an unpartitioned window
sends the whole table. ``with_ordered_scans`` range-partitions hot keys into slices, evaluates
the window within each slice, and merges the result with one summary row per other slice.

Range bounds are sampled from the full sort key, so even rows with the same key and timestamp
can be split. The bounds affect only task balance, never the result.
"""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    ntile,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from hitledger.functions.arrays import bucket_index
from hitledger.settings import get_min_slice_rows
from hitledger.sources.scratch import cached

MAX_SLICES = 32_768
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 20


@dataclass(frozen=True)
class Scan:
    """A window function over ``value`` that can be evaluated slice by slice.

    ``over`` applies the window function and must exclude the current row. ``summary`` takes the
    sort key and aggregates a slice to a single value. ``finish`` merges the result within the
    current slice with the result over the other slices' summaries.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column], Column]
    finish: Callable[[Column, Column], Column]


def last_non_null_before(value: Column) -> Scan:
    """Build a scan for the last non-null ``value`` in the key's preceding rows."""
    return Scan(
        value,
        over=lambda column, window: last(column, ignorenulls=True).over(
            _preceding_rows_frame(window)
        ),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        finish=coalesce,
    )


def next_value(value: Column) -> Scan:
    """Build a scan for ``value`` in the key's next row. ``value`` must never be null."""
    return Scan(
        value,
        over=lambda column, window: lead(column).over(window),
        summary=lambda sort_key: min_by(value, sort_key),
        finish=coalesce,
    )


def running_total(value: Column) -> Scan:
    """Build a scan for the cumulative sum of ``value`` per key, including the current row."""
    return Scan(
        value,
        over=lambda column, window: F.sum(column).over(_preceding_rows_frame(window)),
        summary=lambda sort_key: F.sum(value),
        finish=lambda local, offset: zeroifnull(value)
        + zeroifnull(local)
        + zeroifnull(offset),
    )


def with_ordered_scans(
    rows: DataFrame, keys: list[str], order: list[str], **scans: Scan
) -> DataFrame:
    """Add one column per scan, evaluated over each key's rows in ascending ``order``.

    ``order`` must be unique within a key. ``rows`` is sampled eagerly and read up to two more
    times later, so it should be a plain table scan or a materialized table.
    """
    sort_key = struct(*keys, *order)
    key_hash = xxhash64(lit(0), *keys)
    sort_keys_df = rows.select(*keys, *order)
    bounds = _sample_range_bounds(sort_keys_df, to_json(sort_key), key_hash)
    # Any key can contain one bound by chance; a key with two is larger than a slice.
    bounds_per_key = Counter(key for _, key in bounds)
    hot_keys = {key for key, count in bounds_per_key.items() if count > 1}
    if not hot_keys:
        key_window = Window.partitionBy(*keys).orderBy(*order)
        return rows.withColumns(
            {
                name: s.finish(s.over(s.value, key_window), lit(None))
                for name, s in scans.items()
            }
        )

    is_hot = key_hash.isin(*hot_keys)
    hot_bounds = [bound for bound, key in bounds if key in hot_keys]
    sliced = rows.withColumn(
        "_slice", when(is_hot, bucket_index(sort_key, hot_bounds, sort_keys_df.schema))
    )
    slice_keys = [*keys, "_slice"]
    summary_window = Window.partitionBy(*keys).orderBy("_slice")
    cross_slice_results = (
        sliced.where(is_hot)
        .groupBy(*slice_keys)
        .agg(*(s.summary(struct(*order)).alias(name) for name, s in scans.items()))
        .select(
            struct(*slice_keys).alias("_group"),
            struct(
                *(s.over(col(n), summary_window).alias(n) for n, s in scans.items())
            ).alias("_rest"),
        )
    )
    # Each bound yields at most two slices, so MAX_SLICES limits the broadcast size.
    joined = sliced.join(
        broadcast(cross_slice_results), struct(*slice_keys) == col("_group"), "left"
    )
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order)
    return joined.withColumns(
        {
            name: s.finish(s.over(s.value, slice_window), col("_rest")[name])
            for name, s in scans.items()
        }
    ).drop("_slice", "_group", "_rest")


def _sample_range_bounds(sort_keys_df: DataFrame, *output_cols: Column) -> list[Row]:
    """Return fewer than ``MAX_SLICES`` sorted bounds that split the input roughly evenly."""
    spark = sort_keys_df.sparkSession
    min_slice_rows = get_min_slice_rows(spark)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, _SAMPLES_PER_SLICE / min_slice_rows)
    with cached(sort_keys_df.sample(fraction, seed=1)) as sample:
        sample_count = sample.count()
        max_slices_by_size = int(sample_count / fraction / min_slice_rows)
        num_slices = min(
            max_slices_by_size, _SLICES_PER_PARTITION * num_partitions, MAX_SLICES
        )
        if num_slices < 2:
            return []
        subsample = sample.sample(
            min(1.0, num_slices * _SAMPLES_PER_SLICE / sample_count), seed=2
        )
        global_window = Window.orderBy(*sort_keys_df.columns)
        return (
            subsample.withColumn("_tile", ntile(num_slices).over(global_window))
            .withColumn("_is_cut", col("_tile") > lag("_tile").over(global_window))
            .where("_is_cut")
            .orderBy("_tile")
            .select(*output_cols)
            .collect()
        )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
