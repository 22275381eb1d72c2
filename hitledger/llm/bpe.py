"""Divide-and-conquer byte-pair encoding (BPE), and decoding.

Long texts are recursively split in half, ignoring word boundaries, so text without whitespace
needs no special handling. The leaves are encoded in separate tasks, and adjacent encodings are
merged bottom-up. A split only affects nearby tokens, so each merge re-encodes a window around
the boundary, expanding it until its token ids match the existing ids on both sides.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    col,
    collect_list,
    count,
    posexplode,
    sort_array,
    struct,
)

from hitledger.llm.arrays import Ragged
from hitledger.llm.corpus import repeat_rows, text_sha256, text_or_empty
from hitledger.llm.tasks import WorkerSingleton, map_texts
from hitledger.llm.tokenizer import BatchTokenizer, load_tokenizer

LEAF_CHARS = 16_384

_INITIAL_WINDOW_CHARS = 128
# Minimum number of consecutive tokens that must match between a window and each segment.
_MIN_MATCHING_TOKENS = 8


class Segment(NamedTuple):
    """A span of text and the token ids produced by encoding it in isolation."""

    text: str
    ids: np.ndarray


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    leaf_chars: int = LEAF_CHARS,
    decoded: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` per row, matching the ``tokenizers`` library's output.

    No special tokens are added, and null or empty text produces no ids. Text of at most
    ``leaf_chars`` characters is a single leaf and is encoded without a shuffle. If ``decoded``
    is true, the result also has a ``decoded`` column with the ids decoded back to text.
    """
    tokenizer = load_tokenizer(docs.sparkSession, tokenizer_path)
    schema = "doc_id bigint, ids array<int>" + (", decoded string" if decoded else "")

    def build_batch(doc_ids: pa.Array, ids: Ragged) -> pa.RecordBatch:
        batch = pa.record_batch({"doc_id": doc_ids, "ids": ids.to_arrow()})
        return (
            batch.append_column("decoded", tokenizer.get().decode(ids))
            if decoded
            else batch
        )

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return build_batch(batch["doc_id"], tokenizer.get().encode(batch["text"]))

    def merge_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            leaves = doc["leaves"].flatten()
            texts = leaves.field("text").to_pylist()
            ids = Ragged.from_arrow(leaves.field("ids"))
            merged_ids = merge_leaf_encodings(
                list(map(Segment, texts, ids)), tokenizer.get()
            ).ids
            encoded = build_batch(
                doc["doc_id"], Ragged.from_lengths(merged_ids, [len(merged_ids)])
            )
            yield encoded.append_column("copies", doc["copies"])

    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    is_long = F.length("text") > leaf_chars
    short_docs = map_texts(texts.where(~is_long), encode_batch, schema)
    long_docs = _encode_leaves(texts.where(is_long), tokenizer, leaf_chars)
    long_docs = repeat_rows(
        long_docs.mapInArrow(merge_leaves, f"{schema}, copies bigint"), "copies"
    )
    return short_docs.unionByName(long_docs.select(*short_docs.columns))


def with_decoded_text(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add a ``decoded`` column by decoding ``ids``, including any special tokens.

    Null and out-of-vocabulary ids are skipped, and a null list decodes to an empty string.
    """
    tokenizer = load_tokenizer(encoded.sparkSession, tokenizer_path)

    def decode(ids: pa.Array) -> pa.Array:
        return tokenizer.get().decode(Ragged.from_arrow(ids))

    return encoded.withColumn(
        "decoded", arrow_udf(decode, "string")(array_compact("ids"))
    )


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Recursively split ``text`` in half until each leaf has at most ``leaf_chars`` characters."""
    if len(text) <= leaf_chars:
        return [text]
    middle = len(text) // 2
    return split_into_leaves(text[:middle], leaf_chars) + split_into_leaves(
        text[middle:], leaf_chars
    )


def merge_leaf_encodings(leaves: list[Segment], tokenizer: BatchTokenizer) -> Segment:
    """Merge the encodings of consecutive leaves into the encoding of their concatenated text."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    left = merge_leaf_encodings(leaves[:middle], tokenizer)
    right = merge_leaf_encodings(leaves[middle:], tokenizer)
    window_chars = _INITIAL_WINDOW_CHARS
    while (ids := _reencode_boundary(left, right, window_chars, tokenizer)) is None:
        # Add 1 because doubling alone might never align with token boundaries in periodic text.
        window_chars = 2 * window_chars + 1
    return Segment(left.text + right.text, ids)


def _reencode_boundary(
    left: Segment, right: Segment, window_chars: int, tokenizer: BatchTokenizer
) -> np.ndarray | None:
    """Return the merged token ids, or None if ``window_chars`` per side is too little context.

    The window is encoded both across the boundary and as two halves to identify the tokens
    affected by the split. Its outer edges can also change tokenization, so it is accepted only
    if it shares a run of tokens with each segment outside the affected region.
    """
    tail_text = left.text[-window_chars:]
    head_text = right.text[:window_chars]
    tail_ids, head_ids, window_ids = map(
        tokenizer.encode_one, (tail_text, head_text, tail_text + head_text)
    )
    prefix_length = _common_prefix_length(tail_ids, window_ids)
    suffix_length = _common_prefix_length(
        head_ids[::-1], window_ids[prefix_length:][::-1]
    )
    left_trim = len(tail_ids) - prefix_length
    right_trim = len(head_ids) - suffix_length
    left_overlap = _common_prefix_length(tail_ids[::-1], left.ids[::-1]) - left_trim
    right_overlap = _common_prefix_length(head_ids, right.ids) - right_trim
    for segment, overlap in ((left, left_overlap), (right, right_overlap)):
        if overlap < _MIN_MATCHING_TOKENS and window_chars < len(segment.text):
            return None
    boundary_ids = window_ids[prefix_length : len(window_ids) - suffix_length]
    return np.r_[
        left.ids[: len(left.ids) - left_trim], boundary_ids, right.ids[right_trim:]
    ]


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    mismatches = np.flatnonzero(first[:length] != second[:length])
    return int(mismatches[0]) if len(mismatches) else length


def _encode_leaves(
    texts: DataFrame, tokenizer: WorkerSingleton[BatchTokenizer], leaf_chars: int
) -> DataFrame:
    """Return each distinct row's encoded ``leaves`` in order, and its row count as ``copies``."""

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        leaves = pa.array(
            [split_into_leaves(text, leaf_chars) for text in batch["text"].to_pylist()]
        )
        return batch.drop_columns("text").append_column("leaves", leaves)

    def encode_leaves(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.append_column(
            "ids", tokenizer.get().encode(batch["text"]).to_arrow()
        )

    key_fields = "doc_id bigint, digest string"
    leaves = (
        map_texts(
            texts.withColumn("digest", text_sha256()),
            split_batch,
            f"{key_fields}, leaves array<string>",
        )
        .select("doc_id", "digest", posexplode("leaves").alias("place", "text"))
        .groupBy("doc_id", "digest", "place", "text")
        .agg(count("*").alias("copies"))
    )
    schema = f"{key_fields}, place int, text string, copies bigint, ids array<int>"
    return (
        map_texts(leaves, encode_leaves, schema)
        .groupBy("doc_id", "digest", "copies")
        .agg(sort_array(collect_list(struct("place", "text", "ids"))).alias("leaves"))
    )
