import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from hitledger.llm import packing, queries
from hitledger.llm.queries import BYTE_TOKENIZER
from hitledger.llm.tokenizer import resolve_tokenizer_path
from tests.compare import assert_same_rows, to_rows
from tests.llm.corpora import make_documents_df, edge_case_rows, read_corpus_rows


def reference_chunks(rows, tokenizer, capacity=2048):
    for doc_id, text in rows:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        starts = sorted({0, *range(len(ids) - capacity, 0, -capacity)})
        for index, (start, chunk) in enumerate(zip(starts, np.split(ids, starts[1:]))):
            yield doc_id, index, start, len(chunk), zlib.crc32(chunk.tobytes())


def validated_sequence_lengths(placements, capacity):
    """Return each sequence's token count, asserting its chunks are contiguous and within capacity."""
    seq_lengths = defaultdict(int)
    chunks = placements.select(["offset", "length", "sequence_id"])
    for offset, length, sequence_id in sorted(to_rows(chunks)):
        assert offset == seq_lengths[sequence_id]
        seq_lengths[sequence_id] += length
    assert all(seq_length <= capacity for seq_length in seq_lengths.values())
    return list(seq_lengths.values())


def make_lengths_df(spark, lengths):
    return spark.createDataFrame([(length,) for length in lengths], "length bigint")


def test_query_matches_reference_chunks_and_packs_efficiently(
    spark, corpus_dir, libraries
):
    result = queries.best_fit_packing(spark, corpus_dir).toArrow()
    expected = reference_chunks(read_corpus_rows(corpus_dir), libraries[BYTE_TOKENIZER])
    assert_same_rows(
        to_rows(result.drop_columns(["sequence_id", "offset"])), list(expected)
    )
    seq_lengths = validated_sequence_lengths(result, 2048)
    assert len(seq_lengths) <= math.ceil(1.01 * sum(seq_lengths) / 2048) + 1


def test_packing_in_small_groups_is_near_optimal(spark):
    rng = random.Random(1)
    lengths = [min(100, 1 + int(rng.expovariate(1 / 25))) for _ in range(3000)]
    packed_df = packing.with_placement(
        make_lengths_df(spark, lengths), 100, group_size=60, fan_in=4
    )
    seq_lengths = validated_sequence_lengths(packed_df, 100)
    assert sum(seq_lengths) == sum(lengths)
    assert len(seq_lengths) <= 1.03 * sum(lengths) / 100


def test_underfull_bins_merge_across_all_tree_levels(spark):
    packed_df = packing.with_placement(
        make_lengths_df(spark, [1] * 90), 100, group_size=8, fan_in=4
    )
    assert validated_sequence_lengths(packed_df, 100) == [90]


def test_underfull_bin_stays_open_while_cross_group_merge_is_possible(spark):
    chunks_df = make_lengths_df(spark, [60, 40] * 60).coalesce(1)
    packed_df = packing.with_placement(chunks_df, 100, group_size=16, fan_in=16)
    seq_lengths = sorted(validated_sequence_lengths(packed_df, 100))
    assert sum(seq_lengths) == 6000
    assert seq_lengths[0] + seq_lengths[1] > 100


def test_unmergeable_bins_are_preserved(spark):
    packed_df = packing.with_placement(
        make_lengths_df(spark, [60] * 200), 100, group_size=20, fan_in=4
    )
    assert validated_sequence_lengths(packed_df, 100) == [60] * 200


def test_placement_preserves_other_columns_and_treats_null_length_as_zero(spark):
    chunks_df = make_documents_df(spark, edge_case_rows()).withColumn(
        "length", col("n_chars") % 10
    )
    packed_df = packing.with_placement(chunks_df, 10)
    assert packed_df.columns == [
        *chunks_df.drop("offset").columns,
        "sequence_id",
        "offset",
    ]
    assert packed_df.count() == len(edge_case_rows())
    assert validated_sequence_lengths(packed_df.fillna({"length": 0}), 10)


def test_best_fit_selects_tightest_bin_and_rejects_oversized_items():
    bins, offsets, loads = packing.pack_best_fit(np.array([5, 7, 3, 4]), 10)
    assert (list(bins), list(offsets), list(loads)) == (
        [0, 1, 1, 0],
        [0, 0, 7, 5],
        [9, 10, 0, 0],
    )
    with pytest.raises(ValueError, match="length"):
        packing.pack_best_fit(np.array([11]), 10)


def test_assembled_sequences_contain_each_document_at_its_offset(spark, libraries):
    texts = {1: "one two three", 2: "four", 3: None, 4: "five six seven eight"}
    docs = make_documents_df(spark, list(texts.items()))
    chunks_df = packing.chunk_documents(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), end_id=0, capacity=6
    )
    decoded_texts = {}
    decode = libraries[BYTE_TOKENIZER].decode
    for row in packing.assemble_sequences(
        packing.with_placement(chunks_df, 6)
    ).collect():
        chunks = np.split(np.frombuffer(row.tokens, "<u4"), row.offsets[1:])
        decoded_texts |= {
            doc_id: decode(ids[:-1]) for doc_id, ids in zip(row.doc_ids, chunks)
        }
    assert decoded_texts == {doc_id: text or "" for doc_id, text in texts.items()}
