import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from hitledger.llm.fingerprints import (
    DEFAULT_CELLS,
    compare_fingerprints,
    compare_versions,
    paragraph_digests,
    with_fingerprint,
)
from tests.llm.corpora import make_documents_df, edge_case_rows


def lines(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def version_pairs():
    rng = random.Random(3)
    edge_case_texts = [text for _, text in edge_case_rows()]
    random_texts = [
        lines(rng.choices(range(40), k=rng.randint(0, 60))) for _ in range(200)
    ]
    long_texts = [
        lines(range(20_000)),
        lines(range(2, 20_001)),
        "same\n" * 70_000,
        "same\n" * 69_990,
    ]
    texts = edge_case_texts + random_texts + long_texts
    return list(zip(texts, texts[1:]))


def test_peeling_recovers_exact_paragraph_diff(spark):
    pairs = spark.createDataFrame(version_pairs(), "old string, new string")
    comparisons = pairs.select(
        *map(paragraph_digests, ("old", "new")), compare_versions("old", "new")
    )
    cell_counts = set()
    for old_digests, new_digests, diff in comparisons.collect():
        old = Counter(old_digests)
        new = Counter(new_digests)
        assert diff.removed == sorted((old - new).elements())
        assert diff.added == sorted((new - old).elements())
        assert diff.likeness == (
            (old & new).total() / (old | new).total() if old | new else 1
        )
        assert (diff.old_fingerprint == diff.new_fingerprint) == (old == new)
        cell_counts.add(diff.cells_needed)
    assert min(cell_counts) == DEFAULT_CELLS and len(cell_counts) > 2


def test_recovers_small_diffs_of_long_texts_from_fingerprints_alone(spark):
    texts = [lines(range(5000)), lines(range(1, 5002)), lines(range(500, 5000)), None]
    rows = (
        with_fingerprint(make_documents_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    base, small_edit, large_edit, empty = (row.fingerprint for row in rows)
    assert len(base) == len(empty)
    pairs = spark.createDataFrame(
        [(base, small_edit), (base, large_edit), (base, None), (empty, empty)]
    )
    comparisons = pairs.select(compare_fingerprints("_1", "_2")).collect()
    small_diff, large_diff, null_diff, empty_diff = (row[0] for row in comparisons)
    assert (len(small_diff.removed), len(small_diff.added), small_diff.likeness) == (
        1,
        2,
        4999 / 5002,
    )
    assert large_diff is None and null_diff is None
    assert empty_diff.likeness == 1


def test_fingerprint_matches_compare_versions_for_every_row(spark):
    docs = with_fingerprint(make_documents_df(spark, edge_case_rows()))
    fingerprints_match = (
        col("fingerprint") == compare_versions("text", "text")["new_fingerprint"]
    )
    assert docs.where(fingerprints_match).count() == len(edge_case_rows())
    assert with_fingerprint(make_documents_df(spark, [])).collect() == []


def test_rejects_cell_count_not_divisible_by_three(spark):
    with pytest.raises(ValueError, match="multiple"):
        with_fingerprint(make_documents_df(spark, []), cells=10)
