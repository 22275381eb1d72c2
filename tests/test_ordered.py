"""Test the skew-safe window operators against reference results computed in Python."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from hitledger.operators.ordered import (
    last_non_null_before,
    next_value,
    running_total,
    with_ordered_scans,
)
from hitledger.operators.series import fill_gaps, with_trailing_windows
from hitledger.operators.shares import with_group_totals
from hitledger.settings import MIN_SLICE_ROWS_SETTING, overridden
from tests.compare import assert_same_rows, to_rows


@pytest.mark.parametrize("slice_rows", [2, 25, 10_000])
@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_scans_are_independent_of_slice_size(spark, keys, slice_rows):
    rng = random.Random(slice_rows)
    key_values = ["hot", "hot", None, 'é"']
    rows = [
        (rng.choice(key_values), rng.randrange(3), n, rng.choice([None] * 20 + [n]))
        for n in range(400)
    ]
    expected = []
    for row in rows:
        partition_rows = sorted(
            other[1:] for other in rows if not keys or other[0] == row[0]
        )
        index = partition_rows.index(row[1:])
        preceding_values = [
            value for *_, value in partition_rows[:index] if value is not None
        ]
        next_id = (
            partition_rows[index + 1][1] if index + 1 < len(partition_rows) else None
        )
        last_value = preceding_values[-1] if preceding_values else None
        expected.append(
            (*row, last_value, next_id, sum(preceding_values) + (row[3] or 0))
        )

    with overridden(spark, {MIN_SLICE_ROWS_SETTING: str(slice_rows)}):
        result_df = with_ordered_scans(
            spark.createDataFrame(rows, "key string, second int, id int, value int"),
            keys,
            ["second", "id"],
            last=last_non_null_before(col("value")),
            following=next_value(col("id")),
            total=running_total(col("value")),
        )
    assert_same_rows(to_rows(result_df), expected)


def test_hot_key_with_tied_timestamps_is_spread_across_partitions(spark):
    skewed_df = spark.range(40_000).withColumns({"key": lit("hot"), "second": lit(0)})
    settings = {MIN_SLICE_ROWS_SETTING: "500", "spark.sql.adaptive.enabled": "false"}
    with overridden(spark, settings):
        result_df = with_ordered_scans(
            skewed_df, ["key"], ["second", "id"], rank=running_total(lit(1))
        )
        partition_rank_offsets = to_rows(
            result_df.select(spark_partition_id(), col("rank") - col("id"))
        )
    assert {offset for _, offset in partition_rank_offsets} == {1}
    assert max(Counter(partition_rank_offsets).values()) < 40_000 / 3


def test_trailing_windows_span_block_boundaries(spark):
    sparse_df = spark.createDataFrame(
        [(-3, 1), (9_999, 10), (20_001, 100)], "t int, n int"
    )
    dense_df = fill_gaps(sparse_df, "t")

    def build_rolling_sum(window):
        return {"recent": F.sum("n").over(window.rangeBetween(-4, 0))}

    sums = dict(
        to_rows(
            with_trailing_windows(dense_df, [], "t", 4, build_rolling_sum).select(
                "t", "recent"
            )
        )
    )
    assert sorted(sums) == list(range(-3, 20_002))
    assert {t: n for t, n in sums.items() if n} == (
        dict.fromkeys(range(-3, 2), 1)
        | dict.fromkeys(range(9_999, 10_004), 10)
        | {20_001: 100}
    )


def test_group_totals_sum_across_all_salt_buckets(spark):
    df = spark.range(5000).withColumn("key", col("id") < 3)
    totals_df = (
        with_group_totals(df, "key", "id", total="id").groupBy("key", "total").count()
    )
    assert sorted(to_rows(totals_df)) == [
        (False, sum(range(3, 5000)), 4997),
        (True, 3, 3),
    ]
