import random
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from hitledger.llm import minhash, queries, tiles
from hitledger.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from hitledger.llm.minhash import JoinSettings
from tests.compare import assert_same_rows, to_rows
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    read_corpus_rows,
)

SMALL_BLOCK_OPTIONS = {"block_rows": 16, "block_shingles": 6000}


def shingle_set(text, size=5):
    words = (text or "").lower().split()
    return {
        hash(tuple(words[i : i + size])) for i in range(max(1, len(words) - size + 1))
    }


def reference_similar_pairs(rows, threshold=0.8, size=5):
    shingles = [shingle_set(text, size) for _, text in rows]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if (
            similarity := overlap / (len(shingles[a]) + len(shingles[b]) - overlap)
        ) >= threshold:
            yield a, b, similarity


def reference_clusters(rows, **pair_options):
    clusters = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b, _ in reference_similar_pairs(rows, **pair_options):
        degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
        merged = clusters[a] | clusters[b]
        for i in merged:
            clusters[i] = merged
    member_ids = [{rows[i][0] for i in members} - {None} for members in clusters]
    return [
        (row[0], min(ids, default=None), n)
        for row, ids, n in zip(rows, member_ids, degrees)
    ]


def near_duplicate_rows():
    """Return near-threshold variants, a long similarity chain, texts sharing a passage and exact duplicates."""
    rng, variants = random.Random(5), []
    for i in range(70):
        words = generate_text(10, 120).split()
        for position in rng.sample(range(120), rng.randint(0, 3)):
            words[position] = f"new{i}"
        variants.append(" ".join(words))
    chain_words = generate_text(11, 500).split()
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 8)]
    rng.shuffle(chain)
    same_prefix = [
        generate_text(12, 80) + " " + generate_text(100 + i, 25) for i in range(40)
    ]
    return list(
        enumerate(
            variants + chain + same_prefix + [variants[1]] * 80 + [variants[2].upper()]
        )
    )


def test_query_matches_all_pairs_reference(spark, corpus_dir):
    result = to_rows(queries.jaccard_join(spark, corpus_dir))
    assert_same_rows(result, reference_clusters(read_corpus_rows(corpus_dir)))


def test_groups_spanning_many_tiles_count_each_link_exactly_once(spark):
    result = cluster_near_duplicates(
        make_documents_df(spark, near_duplicate_rows()),
        JoinSettings(**SMALL_BLOCK_OPTIONS),
    )
    actual = to_rows(result.select("doc_id", "class_id", "n_links"))
    assert_same_rows(actual, reference_clusters(near_duplicate_rows()))


def test_dense_cluster_is_linked_without_pairwise_comparison(spark):
    words = generate_text(20, 300).split()
    variants = [" ".join([*words[:i], "new", *words[i + 1 :]]) for i in range(300)]
    truncated = [" ".join(words[:length]) for length in (235, 245, 250, 260)]
    rows = list(enumerate(variants + truncated + variants[:9]))
    tiled_counts = []
    original_tiled = tiles.tiled

    def tiled_spy(*args):
        tiled_counts.append((result := original_tiled(*args)).count())
        return result

    with mock.patch.object(tiles, "tiled", tiled_spy):
        result = cluster_near_duplicates(
            make_documents_df(spark, rows), JoinSettings(**SMALL_BLOCK_OPTIONS)
        )
    assert_same_rows(
        to_rows(result.select("doc_id", "class_id", "n_links")),
        reference_clusters(rows),
    )
    n_bucket_rows, n_neighbourhood_rows = tiled_counts
    assert n_bucket_rows < JoinSettings().bands * len(
        rows
    ) and n_neighbourhood_rows < 2 * len(rows)


def test_pair_similarity_is_exact_with_custom_settings(spark):
    rows = sorted(
        {
            text: (doc_id, text) for doc_id, text in reversed(near_duplicate_rows())
        }.values()
    )
    settings = JoinSettings(threshold=0.6, shingle_words=3, **SMALL_BLOCK_OPTIONS)
    expected = [
        (rows[a][0], rows[b][0], similarity)
        for a, b, similarity in reference_similar_pairs(rows, 0.6, 3)
    ]
    assert_same_rows(
        to_rows(
            find_similar_pairs(
                make_documents_df(spark, near_duplicate_rows()), settings
            )
        ),
        expected,
    )


def test_dedup_keeps_one_full_row_per_cluster_with_inclusive_threshold(spark):
    words = "a b c d e f g h i".split()
    docs = make_documents_df(
        spark, [*edge_case_rows(), (30, " ".join(words)), (31, " ".join(words[:-1]))]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [1, 2, None, 3, 6, 7, 8, -9, 2**63 - 1, 30]
    assert_same_rows(
        to_rows(deduplicated_df.select("doc_id")), [(doc_id,) for doc_id in expected]
    )


def test_whitespace_at_end_of_batch_is_ignored_regardless_of_buffer_padding():
    # The dummy bytes after the text simulate unused memory.
    buffers = np.array([0, 5], np.int32), b"a b \n\xff\xff\xff\xff"
    texts = pa.StringArray.from_buffers(1, *map(pa.py_buffer, buffers))
    assert len(minhash.hash_shingles(texts, 1).values) == 2


def test_pruning_drops_dissimilar_pairs_and_keeps_similar_pairs():
    settings = JoinSettings()
    words = generate_text(1, 2000).split()
    texts = [" ".join(words[start : start + 904]) for start in (0, 100, 500)]
    signatures, _ = minhash.compute_minhash(
        minhash.hash_shingles(pa.array(texts), 5), settings
    )
    signature_column = pa.array([row.tobytes() for row in signatures])
    pruner = minhash.Signatures(
        signature_column, minhash.min_match_thresholds(settings)
    )
    assert list(zip(*pruner.prune(np.array([0, 0]), np.array([1, 2])))) == [(0, 1)]


def test_pruning_cutoff_approaches_threshold_with_more_hashes_or_higher_tolerance():
    strict, relaxed = (
        minhash.min_match_thresholds(JoinSettings(tolerance=t)) for t in (1e-7, 1e-2)
    )
    ratios = [
        min_matches / (minhash.HASHES_PER_STEP * step)
        for step, min_matches in enumerate(strict, 1)
    ]
    assert ratios == sorted(ratios) and ratios[-1] < 0.8
    assert all(a < b for a, b in zip(strict, relaxed))


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        JoinSettings(threshold=0)
