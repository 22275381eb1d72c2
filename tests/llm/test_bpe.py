import hashlib
import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hitledger.llm import bpe, queries
from hitledger.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from hitledger.llm.tokenizer import BatchTokenizer, resolve_tokenizer_path
from tests.compare import assert_same_rows, to_rows
from tests.llm.corpora import make_documents_df, edge_case_rows, read_corpus_rows

# Edge cases for normalizers, pre-tokenizer patterns and special tokens.
TEXT_FRAGMENTS = [
    *"the ing a A 7 ! . ' 's 'll é É é ̣ Σ İ ß 語 😀 ᄀ ᅡ <| <|endoftext|>".split(),
    *[" ", "  ", "\n", "\r\n", "\t", " ", " ", "\u0085", "\x00", "\x1c"],
]
repeated_fragments = st.builds(
    str.__mul__, st.sampled_from(TEXT_FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 150])
)
texts = st.lists(repeated_fragments, max_size=60).map("".join)


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def pair(request, libraries):
    """Return a ``BatchTokenizer`` and the reference tokenizer for the same vocabulary file."""
    definition = Path(resolve_tokenizer_path(request.param)).read_text("utf-8")
    return BatchTokenizer(definition), libraries[request.param]


def encode_with_tree(text, leaf_chars, tokenizer):
    leaves = [
        bpe.Segment(leaf, tokenizer.encode_one(leaf))
        for leaf in bpe.split_into_leaves(text, leaf_chars)
    ]
    return bpe.merge_leaf_encodings(leaves, tokenizer).ids.tolist()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, max_examples=200)
@given(batch=st.lists(texts, min_size=2, max_size=5))
def test_per_word_encoding_matches_reference(pair, batch):
    tokenizer, reference = pair
    ids = tokenizer.encode(pa.array(batch)[1:])
    expected = [
        reference.encode(text, add_special_tokens=False).ids for text in batch[1:]
    ]
    assert [row.tolist() for row in ids] == expected
    assert tokenizer.decode(ids).to_pylist() == reference.decode_batch(expected, False)


def test_trailing_whitespace_is_encoded_independently_of_next_text(pair):
    tokenizer, reference = pair
    batch = ["one\n\n", "two\xa0 ", "", "three"]
    expected = [reference.encode(text).ids for text in batch]
    assert [row.tolist() for row in tokenizer.encode(pa.array(batch))] == expected


@settings(deadline=None, max_examples=150)
@given(text=texts, leaf_chars=st.integers(20, 700))
def test_merged_leaf_encodings_match_full_text_encoding(pair, text, leaf_chars):
    tokenizer, reference = pair
    assert encode_with_tree(text, leaf_chars, tokenizer) == reference.encode(text).ids


@pytest.mark.parametrize("unit", ["a", "ab", "abc", "=", "0", " ", "'s", "thereinto"])
def test_merged_leaf_encodings_match_reference_without_word_boundaries(pair, unit):
    tokenizer, reference = pair
    text = "x" + (unit * 6000)[:6001] + "y"
    assert encode_with_tree(text, 500, tokenizer) == reference.encode(text).ids


def test_does_not_split_on_spaces_when_normalizer_spans_words():
    definition = json.loads(
        Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text("utf-8")
    )
    definition["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "c",
    }
    tokenizer = BatchTokenizer(json.dumps(definition))
    assert tokenizer.decode(tokenizer.encode(pa.array(["a b"]))).to_pylist() == ["c"]


def test_bpe_query_matches_reference(spark, corpus_dir, libraries):
    reference = libraries[WORD_TOKENIZER]
    expected = []
    for doc_id, text in read_corpus_rows(corpus_dir):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    assert_same_rows(to_rows(queries.bpe_encoding(spark, corpus_dir)), expected)


def test_round_trips_texts_split_into_many_leaves(spark):
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    rows = edge_case_rows()
    encoded = bpe.encode(make_documents_df(spark, rows), path, leaf_chars=200)
    decoded = bpe.with_decoded_text(encoded, path).select("doc_id", "decoded")
    assert_same_rows(to_rows(decoded), [(doc_id, text or "") for doc_id, text in rows])


def test_decoding_skips_invalid_token_ids(spark):
    encoded = spark.createDataFrame(
        [(None,), ([0, None, -1, 99_999, 0],)], "ids array<int>"
    )
    decoded = bpe.with_decoded_text(encoded, resolve_tokenizer_path(BYTE_TOKENIZER))
    assert [row.decoded for row in decoded.collect()] == ["", "!!"]
