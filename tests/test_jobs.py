"""Test batch job guarantees: idempotency, failure recovery and auxiliary tables."""

import re
from contextlib import contextmanager
from datetime import timedelta
from unittest import mock

import pytest

from hitledger.functions.clock import DAY, HOUR
from hitledger.jobs import analysis, daily_totals, deliveries, host_sketches, load
from hitledger.jobs import quality_gate, retention
from hitledger.sources.folders import Folder
from hitledger.sources.logfiles import write_log_files
from hitledger.sources.store import Snapshot, Store
from tests import tables
from tests.compare import assert_same_rows, to_rows
from tests.tables import NOON, make_log_line, make_request

TODAY = NOON.date()
TOMORROW = TODAY + timedelta(days=1)


@contextmanager
def stopped_before_publishing():
    with mock.patch.object(Folder, "create_text", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            yield


@pytest.fixture
def log_folder(spark, tmp_path):
    raw_lines = [
        make_log_line(size=5),
        make_log_line(size=5),
        make_log_line(time=DAY),
        make_log_line(time=None, size=0),
        "torn",
        "",
    ]
    write_log_files(tables.lines(spark, raw_lines), str(tmp_path / "logs"))
    return str(tmp_path / "logs")


def test_analysis_counts_dropped_lines(spark, log_folder):
    result = analysis.analyse_logs(spark, log_folder)
    assert (result.lines, result.null_lines, result.lines_without_status) == (6, 0, 2)
    assert to_rows(result.reports.where("report = 'status'")) == [
        ("status", "200", 4.0)
    ]
    result = analysis.analyse_lines(
        tables.lines(spark, [None, None, "torn", make_log_line()])
    )
    assert (result.lines, result.null_lines, result.lines_without_status) == (4, 2, 1)


def test_load_is_idempotent_and_recovers_from_interruption(store, log_folder):
    with stopped_before_publishing():
        load.load_request_table(store, log_folder)
    assert store.read(load.REQUESTS).isEmpty()
    load.load_request_table(store, log_folder)
    load.load_request_table(store, log_folder)

    expected_by_date = [
        ("requests", TODAY, 2, 10),
        ("requests", TOMORROW, 1, 100),
        ("requests", None, 1, 0),
    ]
    assert_same_rows(
        to_rows(load.summarise_load(store)),
        [*expected_by_date, ("quarantine", None, 2, 0)],
    )
    assert sorted(to_rows(store.read(load.QUARANTINE).select("value"))) == [
        ("",),
        ("torn",),
    ]


def test_load_preserves_rows_from_other_folders_in_shared_partitions(
    spark, store, log_folder
):
    later_folder = f"{log_folder}-later"
    write_log_files(
        tables.lines(
            spark, [make_log_line(time=30 * DAY), make_log_line(size=7), "also torn"]
        ),
        later_folder,
    )
    load.load_request_table(store, log_folder)
    original_files = store.read(load.REQUESTS, [TOMORROW]).inputFiles()
    load.load_request_table(store, later_folder)
    load.load_request_table(store, f"file://{later_folder}/")
    load.reload_dates(store, later_folder, [TODAY])

    counts_by_date = {
        row.log_date: row.n_rows for row in load.summarise_load(store).collect()[:-1]
    }
    assert counts_by_date == {
        TODAY: 3,
        TOMORROW: 1,
        TODAY + timedelta(days=30): 1,
        None: 1,
    }
    assert store.read(load.QUARANTINE).count() == 3
    assert store.read(load.REQUESTS, [TOMORROW]).inputFiles() == original_files


def test_load_raises_when_glob_matches_no_files(store, log_folder):
    with pytest.raises(FileNotFoundError, match="matches"):
        load.load_request_table(store, log_folder, "*.gzip")
    assert store.snapshot().manifest["version"] == 0


def test_load_reads_input_files_once(store, log_folder):
    with mock.patch.object(load, "scan_log_lines", side_effect=AssertionError):
        load.load_request_table(store, log_folder)


def test_analysis_reports_use_partition_pruning(spark, log_folder):
    plan = (
        analysis.analyse_logs(spark, log_folder)
        .reports._jdf.queryExecution()
        .simpleString()
    )
    partition_filters = re.findall(r"FileScan.*PartitionFilters: \[(.*?)\]", plan)
    assert partition_filters and all(
        "counted_by" in predicate for predicate in partition_filters
    )


def test_reload_dates_overwrites_only_requested_partition(store, log_folder):
    load.load_request_table(store, log_folder)
    load.reload_dates(store, log_folder, [TOMORROW])
    assert store.read(load.REQUESTS).count() == 4
    assert [f.rpartition("=")[2] for f in store.retired_folders(load.REQUESTS)] == [
        str(TOMORROW)
    ]


def test_load_is_not_published_on_row_count_mismatch(store, log_folder):
    original_split = Snapshot.split
    with mock.patch.object(
        Snapshot,
        "split",
        lambda self, df, *args: original_split(self, df.limit(1), *args),
    ):
        with pytest.raises(load.RowCountMismatchError):
            load.load_request_table(store, log_folder)
    assert store.read(load.REQUESTS).isEmpty()


@pytest.mark.parametrize("offered", [(1, 2), (2, 1)])
def test_keeps_latest_delivery_regardless_of_load_order_or_interruption(
    spark, store, offered
):
    def make_delivery_df(file_id):
        row = {
            "file_id": file_id,
            "file_name": "a.gz",
            "delivered_at": NOON + timedelta(file_id),
        }
        return tables.make_df(spark, "log_files", [row])

    lines_df = tables.lines(spark, [make_log_line()], 1).union(
        tables.lines(spark, [make_log_line(status=404)] * 2, 2)
    )
    first_df, second_df = map(make_delivery_df, offered)
    assert deliveries.load_new_deliveries(store, first_df, lines_df) == 1
    with stopped_before_publishing():
        deliveries.load_new_deliveries(store, second_df, lines_df)
    assert (
        deliveries.load_new_deliveries(
            Store(spark, store.path), first_df.union(second_df), lines_df
        )
        == 1
    )

    manifest = store.snapshot().manifest
    assert (
        deliveries.load_new_deliveries(store, first_df.union(second_df), lines_df) == 0
    )
    assert store.snapshot().manifest == manifest
    assert to_rows(deliveries.summarise_stored_files(store)) == [
        ("a.gz", 2, 2, 2, 200, NOON, NOON)
    ]
    assert to_rows(store.read(deliveries.DELIVERED_REQUESTS).select("file_id")) == [
        (2,),
        (2,),
    ]


def test_daily_totals_upsert_is_idempotent_and_rewrites_only_affected_partitions(
    spark, store
):
    initial_requests = [
        make_request(),
        make_request(endpoint="/a"),
        make_request(time=DAY),
    ]
    batch_df = tables.history(
        spark,
        [make_request(status=404), make_request(endpoint=""), make_request(time=None)],
    )
    daily_totals.add_batch(store, tables.history(spark, initial_requests), "start")
    original_files = store.read(daily_totals.DAILY_TOTALS, [TOMORROW]).inputFiles()
    with stopped_before_publishing():
        daily_totals.add_batch(store, batch_df, "late")
    daily_totals.add_batch(store, batch_df, "late")
    daily_totals.add_batch(store, batch_df, "late")

    assert sorted(
        to_rows(daily_totals.get_totals_with_merge_outcome(store, "late"))
    ) == [
        (TODAY, "", 1, 0, 100, "inserted"),
        (TODAY, "/", 2, 1, 200, "updated"),
        (TODAY, "/a", 1, 0, 100, "kept"),
        (TOMORROW, "/", 1, 0, 100, "kept"),
    ]
    assert (
        store.read(daily_totals.DAILY_TOTALS, [TOMORROW]).inputFiles() == original_files
    )


def test_quality_gate_quarantines_all_lines_of_rejected_file(spark, store):
    at_threshold_df = tables.lines(spark, [make_log_line()] * 19 + ["torn"], file_id=1)
    above_threshold_df = tables.lines(spark, [make_log_line()] * 18 + [None], file_id=2)
    files_df = tables.make_df(spark, "log_files", [])
    quality_gate.validate_files(
        store, files_df, at_threshold_df.union(above_threshold_df)
    )
    assert_same_rows(
        to_rows(store.read(quality_gate.REJECTED_LINES)), to_rows(above_threshold_df)
    )


def test_retention_archives_each_request_once_with_mid_hour_cutoff(spark, store):
    requests = [make_request(time=time) for time in (-DAY, 0, 1799, 1800, HOUR, None)]
    retention.store_history(store, tables.history(spark, requests))
    cutoff = NOON + timedelta(minutes=30)
    with stopped_before_publishing():
        retention.expire_requests(store, cutoff)
    retention.expire_requests(store, cutoff)
    manifest = store.snapshot().manifest
    retention.expire_requests(store, cutoff)
    assert store.snapshot().manifest == manifest
    assert sorted(to_rows(store.read(retention.HISTORY).select("request_id"))) == [
        (4,),
        (5,),
        (6,),
    ]

    retention.expire_requests(store, NOON + timedelta(hours=1))
    expected_archive = [(NOON - timedelta(days=1), 200, 1, 100), (NOON, 200, 3, 300)]
    assert sorted(to_rows(store.read(retention.ARCHIVE))) == expected_archive


def test_late_batch_merges_into_daily_sketches(spark, store):
    late_df = tables.history(
        spark,
        [make_request(""), make_request("b.org"), make_request("b.org", time=DAY)],
    )
    host_sketches.add_batch(
        store, tables.history(spark, [make_request(""), make_request("a.org")]), "first"
    )
    host_sketches.add_batch(store, late_df, "late")
    host_sketches.add_batch(store, late_df, "late")
    assert sorted(to_rows(host_sketches.estimate_unique_hosts(store))) == [
        ("day", TODAY, 4, 3),
        ("day", TOMORROW, 1, 1),
        ("month", TODAY.replace(day=1), 5, 3),
        ("week", TODAY, 5, 3),
    ]
