import random

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from hitledger.llm.queries import BYTE_TOKENIZER
from hitledger.llm.token_files import (
    TokenFormat,
    count_tokens,
    list_token_files,
    write_token_files,
)
from hitledger.llm.tokenizer import resolve_tokenizer_path
from tests.compare import assert_same_rows, to_rows
from tests.llm.corpora import make_documents_df, edge_case_rows


def reference_scan(ids, separator):
    spans, start = [], 0
    for i, token in enumerate(ids):
        if token == separator:
            spans.append((len(spans), start, i - start, True))
            start = i + 1
    return spans + [(len(spans), start, len(ids) - start, False)] * (start < len(ids))


def rows_with_file_names(counts_df):
    return [(path.rpartition("/")[2], *rest) for path, *rest in to_rows(counts_df)]


@pytest.mark.parametrize(("id_bytes", "block_tokens"), [(2, 7), (4, 16), (2, 1000)])
def test_finds_documents_across_block_boundaries(
    spark, tmp_path, id_bytes, block_tokens
):
    token_format = TokenFormat(separator=9, id_bytes=id_bytes)
    rng = random.Random(0)
    files = {
        "mixed.bin": rng.choices([1, 9 << 8, 9], [5, 5, 2], k=120) + [9],
        "one long #1 100%.bin": [1] * 70 + [9] + [2] * 41,
        "only_separators.bin": [9] * 14,
        "no_separator.bin": [3] * 16,
        "empty.bin": [],
    }
    for name, ids in files.items():
        # The trailing byte simulates a truncated token ID.
        (tmp_path / name).write_bytes(
            np.array(ids, token_format.dtype).tobytes() + b"\x09"
        )
    files_df = list_token_files(spark, str(tmp_path))
    files_df = files_df.union(files_df).union(spark.sql("SELECT string(NULL), 5L"))
    expected = [
        (name, *span) for name, ids in files.items() for span in reference_scan(ids, 9)
    ]
    assert_same_rows(
        rows_with_file_names(count_tokens(files_df, token_format, block_tokens)),
        expected,
    )


def test_documents_round_trip_through_token_files(spark, tmp_path):
    token_format = TokenFormat(separator=50_256)
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    docs = make_documents_df(spark, edge_case_rows()).repartition(3)
    manifest_df = write_token_files(docs, str(tmp_path), tokenizer_path, token_format)
    doc_id_by_location = {
        (row.path.rpartition("/")[2], row.position): row.doc_id
        for row in manifest_df.collect()
    }
    counts_df = count_tokens(
        list_token_files(spark, str(tmp_path)), token_format, block_tokens=10_000
    )
    actual = [
        (
            doc_id_by_location[name, position],
            np.fromfile(tmp_path / name, "<u2")[start:][:length].tolist(),
        )
        for name, position, start, length, _ in rows_with_file_names(counts_df)
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    assert_same_rows(
        actual,
        [
            (doc_id, tokenizer.encode(text or "").ids)
            for doc_id, text in edge_case_rows()
        ],
    )


def test_repeated_write_does_not_duplicate_files(spark, tmp_path):
    docs = make_documents_df(spark, [(1, "once"), (2, "only")]).coalesce(1)
    for _ in range(2):
        write_token_files(
            docs,
            str(tmp_path),
            resolve_tokenizer_path(BYTE_TOKENIZER),
            TokenFormat(50_256),
        )
    assert len(list(tmp_path.iterdir())) == 1


def test_rejects_separator_that_collides_with_text_token(spark, tmp_path):
    docs = make_documents_df(spark, [(1, "!")])
    with pytest.raises(PythonException, match="separator"):
        write_token_files(
            docs, str(tmp_path), resolve_tokenizer_path(BYTE_TOKENIZER), TokenFormat(0)
        )


def test_empty_input_writes_no_files(spark, tmp_path):
    token_format = TokenFormat(50_256)
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    assert write_token_files(
        make_documents_df(spark, []), str(tmp_path), tokenizer_path, token_format
    ).isEmpty()
    assert count_tokens(list_token_files(spark, str(tmp_path)), token_format).isEmpty()
