"""Tests for duplicate line detection on synthetic logs, with and without hot keys."""

from unittest import mock

import pytest
from pyspark.sql.functions import col

from hitledger.operators import quality
from hitledger.sources.tables import SCHEMAS
from tests.compare import assert_same_rows, to_rows


def generate_log_df(spark, value_expr):
    ids_df = spark.range(0, 20_000, 1, 4)
    return ids_df.selectExpr(
        "id AS line_id", "id % 7 AS file_id", f"'line ' || ({value_expr}) AS value"
    )


def test_unskewed_lines_are_shuffled_once(spark):
    duplicates_df = quality.repeated_lines(generate_log_df(spark, "id DIV 2"))
    assert duplicates_df._jdf.queryExecution().simpleString().count("Exchange") == 1


def test_hot_key_is_not_sorted_in_single_task(spark):
    with mock.patch.object(
        quality, "_repeats_by_sorting", wraps=quality._repeats_by_sorting
    ) as sort_spy:
        duplicates_df = quality.repeated_lines(
            generate_log_df(spark, "if(id % 5 = 0, 0, id)")
        )
    assert sort_spy.call_args.args[0].where("value = 'line 0'").isEmpty()
    assert to_rows(duplicates_df) == [(0, 0, "line 0", 4000, 7)]


@pytest.mark.parametrize("hot", ["", "a", "aAbcde"], ids=["none", "one", "all"])
def test_edge_case_duplicate_counts_are_independent_of_hot_keys(spark, hot):
    rows = [
        *[
            (5, 1, "a"),
            (2, 3, "a"),
            (7, 3, "a"),
            (8, None, "a"),
            (None, 2, "a"),
            (9, 1, "A"),
        ],
        *[(10, 1, "b")] * 2,
        *[(11, None, "c"), (12, None, "c")],
        *[(None, 1, "d"), (None, 2, "d")],
        *[(13, None, "e"), (14, 4, "e")],
        *[(15, 1, ""), (16, 1, None)] * 2,
    ]
    with mock.patch.object(
        quality, "has_hot_key", return_value=col("value").isin(list(hot))
    ):
        duplicates_df = quality.repeated_lines(
            spark.createDataFrame(rows, SCHEMAS["access_log"])
        )
    expected = [
        (2, 3, "a", 5, 4),
        (10, 1, "b", 2, 1),
        (11, None, "c", 2, 1),
        (None, None, "d", 2, 2),
        (13, None, "e", 2, 2),
    ]
    assert_same_rows(to_rows(duplicates_df), expected)
