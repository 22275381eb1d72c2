"""Tests for physical plan properties that determine performance on large logs."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr

from hitledger.jobs.deliveries import load_new_deliveries, summarise_stored_files
from hitledger.jobs.quality_gate import REJECTED_LINES, validate_files
from hitledger.models.not_found import predict_not_found
from hitledger.models.recommend import PageRecommender
from hitledger.operators.abuse import probing_host_groups
from hitledger.operators.redirects import not_found_suggestions
from hitledger.plans.catalog import QUERIES
from hitledger.settings import overridden
from hitledger.sources.scratch import materialize
from hitledger.sources.tables import read_table
from tests.tables import NOON

ONE_PASS_REPORTS = [name for name, query in QUERIES.items() if query.topic == "reports"]

# These settings make Spark treat a sample table as too large to broadcast.
LARGE_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k",
}


@pytest.fixture
def plan_of(spark, data_dirs):
    def get_physical_plan(name):
        return (
            QUERIES[name]
            .run(spark, data_dirs["sf0.001"])
            ._jdf.queryExecution()
            .simpleString()
        )

    return get_physical_plan


@pytest.mark.parametrize("name", ONE_PASS_REPORTS)
def test_standard_report_uses_single_scan_and_regex_match(plan_of, name):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1
    assert plan.count("HTTP/") == 1


@pytest.mark.parametrize("name", ["clean_access_log", "bad_rows", "non_200_requests"])
def test_widest_parsers_stay_under_jit_method_size_limit(
    spark, data_dirs, capsys, name
):
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        QUERIES[name].run(spark, data_dirs["sf0.1"]).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_unused_fields_are_not_extracted(plan_of):
    plan = plan_of("top_hosts")
    assert plan.count("timestamp_ntz") == plan.count("as bigint") == 0


def test_top_k_reports_avoid_full_sort(plan_of):
    assert "TakeOrderedAndProject" in plan_of("top_endpoints")
    assert "Partial" in plan_of("daily_top_endpoints").partition("WindowGroupLimit")[2]


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    assert "StringContains(value,404)" in plan_of("top_not_found_endpoints")
    assert "ReadSchema: struct<time:timestamp_ntz>" in plan_of("logging_gaps")


def final_plans(spark, run_query):
    """Return the final AQE plans of a query's result and of every Parquet write it triggers."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan(df):
        execution = df._jdf.queryExecution()
        execution.toRdd().count()
        plans.append(execution.simpleString())

    def record_and_write(writer, *args, **kwargs):
        record_plan(writer._df)
        original_write(writer, *args, **kwargs)

    settings = LARGE_CLUSTER_CONF | {"spark.sql.shuffle.partitions": "16"}
    settings |= {
        key: "4k" for key in LARGE_CLUSTER_CONF if key.startswith("spark.sql.adaptive")
    }
    with overridden(spark, settings), mock.patch.object(
        DataFrameWriter, "parquet", record_and_write
    ):
        record_plan(run_query())
    return "\n".join(plans)


def skew_join_keys(plans):
    return set(re.findall(r"Join\(skew=true\) \[(\w+)", plans))


def generate_requests_df(spark, num_rows, host_expr, endpoint_expr, status_expr):
    return spark.range(0, num_rows, 1, 4).selectExpr(
        "id AS request_id",
        f"({host_expr}) || '.example' AS host",
        f"{endpoint_expr} AS endpoint",
        f"{status_expr} AS status",
        "TIMESTAMP_NTZ'2024-01-01' AS time",
    )


def test_endpoint_probed_by_all_scanners_triggers_skew_join(spark):
    probes_df = generate_requests_df(
        spark, 30_000, "id DIV 5", "if(id % 5 = 0, '/env', '/' || id)", 404
    )
    assert "group" in skew_join_keys(
        final_plans(spark, lambda: probing_host_groups(probes_df))
    )


def test_unrotated_log_file_triggers_skew_join(spark, data_dirs, store):
    lines_df = read_table(spark, data_dirs["sf0.01"], "access_log").repartition(4)
    lines_df = materialize(
        lines_df.withColumn("file_id", expr("if(line_id % 3 = 0, 1, file_id)"))
    )
    files_df = read_table(spark, data_dirs["sf0.01"], "log_files").where("file_id < 5")

    def load_and_summarise():
        load_new_deliveries(store, files_df, lines_df)
        return summarise_stored_files(store)

    assert "file_id" in skew_join_keys(final_plans(spark, load_and_summarise))


def test_large_rejected_file_triggers_skew_join(spark, data_dirs, store):
    lines_df = read_table(spark, data_dirs["sf0.01"], "access_log").repartition(4)
    # Deliberately corrupt a third of the lines and assign them to one file.
    corrupted_columns = {
        "file_id": expr("if(line_id % 3 = 0, 1, file_id)"),
        "value": expr("if(line_id % 3 = 0, replace(value, ' '), value)"),
    }
    lines_df = materialize(lines_df.withColumns(corrupted_columns))

    def run_validation():
        validate_files(
            store, read_table(spark, data_dirs["sf0.01"], "log_files"), lines_df
        )
        return store.read(REJECTED_LINES)

    assert "file_id" in skew_join_keys(final_plans(spark, run_validation))
    rejected_df = store.read(REJECTED_LINES).where("file_id = 1")
    assert rejected_df.count() == lines_df.where("file_id = 1").count()


def test_path_matched_by_all_typos_triggers_skew_join(spark):
    extra_char_expr = "decode(unhex(hex(id + 19968)), 'UTF-16BE')"
    endpoint_expr = f"'/index' || if(id = 0, '', {extra_char_expr}) || '.html'"
    typos_df = generate_requests_df(
        spark, 10_000, "id", endpoint_expr, "if(id = 0, 200, 404)"
    )
    assert "target" in skew_join_keys(
        final_plans(spark, lambda: not_found_suggestions(typos_df))
    )


def test_hosts_join_top_ranked_pages_on_salted_key(spark):
    views_df = generate_requests_df(spark, 1000, "id", "id % 9 || '/'", 200)
    plans = final_plans(
        spark, lambda: PageRecommender(views_df, NOON).recommendations()
    )
    assert re.search(r"Join.*\[scope#\w+, rank#\w+, salt#\w+\]", plans)
