import hashlib
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from hitledger.llm import queries
from hitledger.llm.exact_dedup import (
    IndexSettings,
    TextIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.compare import assert_same_rows, to_rows
from tests.llm.corpora import make_documents_df, edge_case_rows, generate_text, run_sql

# A third of these rows are duplicates of one text, and some differ only in case or whitespace.
SKEWED_ROWS = list(
    enumerate(
        [generate_text(n % 150, 20) for n in range(200)]
        + ["hot"] * 100
        + ["Hot", "hot ", None, ""]
    )
)


def reference_duplicate_groups(rows):
    for doc_id, text in rows:
        ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        yield doc_id, max(ids), len(ids), doc_id == max(ids), digest


def test_exact_dedup_query_matches_sql(spark, corpus_dir):
    expected = run_sql(queries.EXACT_DEDUP_SQL, corpus_dir)
    assert_same_rows(to_rows(queries.exact_dedup(spark, corpus_dir)), expected)


@pytest.mark.parametrize(
    "settings", [IndexSettings(4000), IndexSettings(12_000, hash_bits=3)]
)
def test_handles_bucket_splits_hot_keys_and_hash_collisions(spark, settings):
    result = find_exact_duplicates(make_documents_df(spark, SKEWED_ROWS), settings)
    assert_same_rows(to_rows(result), list(reference_duplicate_groups(SKEWED_ROWS)))


def test_directory_covers_all_keys_without_bucket_overflow(spark, tmp_path):
    index = TextIndex.build(
        make_documents_df(spark, SKEWED_ROWS), str(tmp_path), IndexSettings(2000)
    )
    slots = index.directory.orderBy("slot").collect()
    assert [row.slot for row in slots] == list(range(2**index.depth))
    assert len({row.local_depth for row in slots}) > 1
    for row in slots:
        unused_bits = index.depth - row.local_depth
        assert row.bucket == row.slot >> unused_bits << unused_bits
    for entry in index.entries.collect():
        assert slots[entry.key >> 63 - index.depth].bucket == entry.bucket
    bucket_sizes = index.entries.groupBy("bucket").agg(F.sum(octet_length("text")))
    assert max(size for _, size in bucket_sizes.collect()) <= 2000


def test_directory_depth_is_bounded_when_text_exceeds_bucket_size(spark, tmp_path):
    docs = make_documents_df(spark, [(1, "x" * 5000), (2, "small")])
    assert TextIndex.build(docs, str(tmp_path), IndexSettings(1000)).depth < 8


def test_index_supports_incremental_build_and_lookup(spark, tmp_path):
    settings = IndexSettings(8000)
    base_index = TextIndex.build(
        make_documents_df(spark, SKEWED_ROWS[-10:]), str(tmp_path / "1"), settings
    )
    extended_index = TextIndex.build(
        make_documents_df(spark, SKEWED_ROWS[:-10]),
        str(tmp_path / "2"),
        settings,
        base_index,
    )
    assert extended_index.depth > base_index.depth
    lookup_docs = make_documents_df(spark, [(1, "hot"), (2, "cold"), (3, None)])
    result = TextIndex(spark, str(tmp_path / "2")).look_up(lookup_docs)
    assert_same_rows(to_rows(result), [(1, 299, 100), (2, None, None), (3, 303, 2)])


def test_keeps_one_complete_row_per_distinct_text(spark):
    docs = make_documents_df(spark, edge_case_rows() + edge_case_rows()[-3:])
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [2, 2, None, 4, 5, 6, 7, 8, -9, 2**63 - 1]
    assert_same_rows(
        to_rows(deduplicated.select("doc_id")), [(doc_id,) for doc_id in expected]
    )


def test_does_not_run_python_on_executors(spark, sample_dir):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path, **options)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        queries.exact_dedup(spark, sample_dir)
    assert len(plans) > 3
    assert not any(
        keyword in plan
        for plan in plans
        for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )
