"""Sessionization tests for normal and high-volume hosts, using synthetic traffic."""

import pytest

from hitledger.functions.requests import MAX_BYTES
from hitledger.operators.skew import has_hot_key
from tests.tables import NOON


def generate_requests_df(spark, host_expr):
    return spark.range(0, 20_000, 1, 4).selectExpr(
        f"({host_expr}) || '.example' AS host",
        "'/' || id % 7 AS endpoint",
        "200 AS status",
        "id AS content_size",
        "TIMESTAMP_NTZ'2024-01-01' + make_dt_interval(0, 0, 0, id) AS time",
    )


def test_has_hot_key_flags_all_skewed_host_rows_with_few_false_positives(spark):
    requests_df = generate_requests_df(spark, "if(id % 5 = 0, 0, id)")
    hot_key_df = requests_df.where(has_hot_key(requests_df, "host"))
    assert hot_key_df.where("host = '0.example'").count() == 4000
    assert hot_key_df.count() < 4100
