import gzip
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark import SparkContext

from hitledger.settings import overridden
from hitledger.sources import scratch
from hitledger.sources.folders import Folder
from hitledger.sources.logfiles import scan_for_parsing, scan_log_lines, write_log_files
from hitledger.sources.store import Store, Table
from tests import tables
from tests.compare import assert_same_rows, to_rows

NOTES_TABLE = Table("notes", "key string, day date, n bigint", partition_by="day")
OTHER_TABLE = Table("other", NOTES_TABLE.schema)
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
ROWS = [("a", MONDAY, 1), (None, MONDAY, 2), ("b", TUESDAY, 3), ("c", None, 4)]


def make_notes_df(spark, rows=ROWS):
    return spark.createDataFrame(rows, NOTES_TABLE.schema)


def plan_nodes(node):
    yield node
    for child_index in range(node.children().size()):
        yield from plan_nodes(node.children().apply(child_index))


def metric_value(node, name):
    return node.metrics().apply(name).value()


@pytest.fixture
def filled(spark, store):
    with store.change() as txn:
        txn.append(NOTES_TABLE, make_notes_df(spark))
    return store


def test_scan_reads_all_lines_from_matching_files_only(spark, tmp_path):
    (tmp_path / "a.gz").write_bytes(gzip.compress(b"one\n\n two \r\nthree\rfour"))
    (tmp_path / "b.gz").write_bytes(gzip.compress("one\n庭\n".encode()))
    (tmp_path / "b.gz.tmp").write_bytes(b"torn")
    (tmp_path / "notes.txt").write_text("not a log\n")

    lines = [row.value for row in scan_log_lines(spark, str(tmp_path)).collect()]
    assert sorted(lines) == ["", " two ", "four", "one", "one", "three", "庭"]
    assert to_rows(scan_log_lines(spark, str(tmp_path), "*.txt")) == [("not a log",)]


def test_export_writes_one_file_per_key(spark, tmp_path):
    lines_df = tables.lines(spark, ["a", None, "b"], 1).union(
        tables.lines(spark, ["a"], 2)
    )
    write_log_files(lines_df, str(tmp_path), "file_id")
    assert len(list(tmp_path.rglob("*.gz"))) == 2
    assert sorted(to_rows(scan_log_lines(spark, str(tmp_path)))) == [
        ("a",),
        ("a",),
        ("b",),
    ]


def test_scan_reads_files_recursively(spark, tmp_path):
    for name in ("a.gz", "server=old/b.gz", "2024/03/c.gz"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(gzip.compress(name[-4:].encode()))
    for scan in (scan_log_lines, scan_for_parsing):
        lines = [row.value for row in scan(spark, str(tmp_path)).collect()]
        assert sorted(lines) == ["a.gz", "b.gz", "c.gz"]


def test_scan_for_parsing_shuffles_only_oversized_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 8)

    def collect_scan_metrics():
        lines_df = scan_for_parsing(spark, str(tmp_path))
        with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
            row_count = len(lines_df.collect())
        nodes = list(plan_nodes(lines_df._jdf.queryExecution().executedPlan()))
        file_counts = [
            metric_value(node, "numFiles")
            for node in nodes
            if "Scan" in node.nodeName()
        ]
        exchanges = [node for node in nodes if node.nodeName() == "Exchange"]
        return (
            row_count,
            file_counts,
            [metric_value(node, "shuffleRecordsWritten") for node in exchanges],
        )

    for file_index in range(8):
        (tmp_path / f"{file_index}.gz").write_bytes(gzip.compress(b"line\n"))
    assert collect_scan_metrics() == (8, [8], [])
    (tmp_path / "huge.gz").write_bytes(
        gzip.compress("\n".join(map(str, range(9999))).encode())
    )
    assert collect_scan_metrics() == (8 + 9999, [8, 1], [9999])


def test_store_reads_full_table_or_selected_partitions(spark, filled):
    assert_same_rows(to_rows(Store(spark, filled.path).read(NOTES_TABLE)), ROWS)
    assert_same_rows(to_rows(filled.read(NOTES_TABLE, [TUESDAY, None])), ROWS[2:])
    assert len(filled.read(NOTES_TABLE, [TUESDAY]).inputFiles()) == 1
    assert to_rows(filled.read(OTHER_TABLE)) == []


def test_upsert_matches_null_keys_and_preserves_other_partitions(spark, filled):
    original_files = filled.read(NOTES_TABLE, [TUESDAY]).inputFiles()
    upsert_rows = [(None, MONDAY, 20), ("d", MONDAY, 5)]
    with filled.change() as txn:
        txn.upsert(NOTES_TABLE, make_notes_df(spark, upsert_rows), ["key", "day"])
    assert_same_rows(
        to_rows(filled.read(NOTES_TABLE)), [ROWS[0], *ROWS[2:], *upsert_rows]
    )
    assert filled.read(NOTES_TABLE, [TUESDAY]).inputFiles() == original_files


def test_aborted_transaction_is_not_visible(spark, filled):
    with pytest.raises(InterruptedError), filled.change() as txn:
        txn.append(OTHER_TABLE, make_notes_df(spark))
        txn.drop(NOTES_TABLE, [MONDAY])
        raise InterruptedError
    assert_same_rows(to_rows(filled.read(NOTES_TABLE)), ROWS)
    assert to_rows(filled.read(OTHER_TABLE)) == []
    assert len(filled.retired_folders(OTHER_TABLE)) == 1


def test_second_concurrent_commit_fails(filled):
    with pytest.raises(FileExistsError), filled.change() as outer_txn:
        outer_txn.drop(NOTES_TABLE, [MONDAY])
        with filled.change() as inner_txn:
            inner_txn.drop(NOTES_TABLE, [TUESDAY])
    assert filled.snapshot().dates(NOTES_TABLE) == {MONDAY, None}


def test_compaction_preserves_rows_and_deletes_no_folders(spark, filled):
    with filled.change() as txn:
        txn.append(NOTES_TABLE, make_notes_df(spark))
        txn.compact(NOTES_TABLE)
    assert_same_rows(to_rows(filled.read(NOTES_TABLE)), ROWS * 2)
    assert len(filled.snapshot().folders(NOTES_TABLE)) == 3
    assert [
        Path(folder).is_dir() for folder in filled.retired_folders(NOTES_TABLE)
    ] == [True] * 6


def test_finds_latest_manifest_without_directory_listing(spark, store):
    for batch_id in range(300):
        with store.change() as txn:
            txn.claim("feed", batch_id)
    with (
        mock.patch.object(Folder, "_entries", side_effect=AssertionError),
        mock.patch.object(
            Folder, "has", autospec=True, side_effect=Folder.has
        ) as exists_spy,
    ):
        assert store.snapshot().manifest["version"] == 300
        assert exists_spy.call_count <= 4
        assert Store(spark, store.path).snapshot().manifest["version"] == 300
        assert exists_spy.call_count < 25


def test_tiered_compaction_limits_folder_count_and_skips_large_folders(
    spark, store, monkeypatch
):
    monkeypatch.setattr("hitledger.sources.store.FOLDERS_PER_TIER", 3)
    folders_by_batch = []
    for batch_id in range(13):
        with store.change() as txn:
            txn.append(
                OTHER_TABLE,
                spark.sql(f"SELECT 'k' AS key, date(NULL) AS day, {batch_id}L AS n"),
            )
            txn.compact_tiers(OTHER_TABLE)
            folders_by_batch.append(txn.folders(OTHER_TABLE))
    assert list(map(len, folders_by_batch)) == [1, 2, 1, 2, 3, 2, 3, 4, 3, 2, 3, 2, 3]
    assert set(folders_by_batch[9]) & set(folders_by_batch[12])
    assert sorted(row.n for row in store.read(OTHER_TABLE).collect()) == list(range(13))


def test_workspace_deletes_superseded_tables_and_cleans_up_on_exit(spark):
    def get_input_folder(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    with scratch.Workspace() as workspace:
        first_df = workspace.keep(make_notes_df(spark))
        second_df = workspace.supersede(first_df.where("n > 1"))
        assert second_df.count() == 3 and not get_input_folder(first_df).exists()
    assert not get_input_folder(second_df).exists()


def test_store_rejects_path_with_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        Store(spark, str(tmp_path / "store[1]"))


def test_staged_data_is_deleted_on_context_exit(spark):
    with scratch.staged(spark, make_notes_df(spark)) as staged_df:
        assert_same_rows(to_rows(staged_df), ROWS)
        folder = Path(staged_df.inputFiles()[0].removeprefix("file://")).parent
        assert folder.exists()
    assert not folder.exists() and folder.parent.exists()


def test_bucketed_staging_avoids_shuffle_and_cleans_up_on_error(spark):
    df = spark.range(100).selectExpr("id", "id % 5 AS key")
    with (
        pytest.raises(InterruptedError),
        scratch.staged_in_buckets(df, "key", 3) as bucketed_df,
    ):
        files = bucketed_df.inputFiles()
        counts_df = bucketed_df.groupBy("key").count()
        assert "Exchange" not in counts_df._jdf.queryExecution().simpleString()
        assert dict(counts_df.collect()) == dict.fromkeys(range(5), 20)
        raise InterruptedError
    assert files and not any(
        Path(file.removeprefix("file:")).exists() for file in files
    )
    assert not spark.catalog.listTables(pattern="hitledger_stage_*")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(
            SimpleNamespace(sparkContext=context, conf={}), "stage"
        )
