"""Write flat token files for training loops and count the tokens in each document.

A token file contains only little-endian unsigned ids, with a separator id after each document.
It has no index, so document lengths are computed by scanning for separators.
"""

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    explode,
    least,
    lit,
    posexplode,
    sequence,
)

from hitledger.llm.arrays import Ragged
from hitledger.llm.corpus import text_or_empty
from hitledger.llm.tasks import split_batches
from hitledger.llm.tokenizer import load_tokenizer
from hitledger.sources.scratch import materialize

BLOCK_TOKENS = 4 * 1024 * 1024

_BLOCKS_PER_TASK = 8


@dataclass(frozen=True)
class TokenFormat:
    """Token file format: the document separator id and the width of each id in bytes."""

    separator: int
    id_bytes: int = 2

    @property
    def dtype(self) -> np.dtype:
        return np.dtype(f"<u{self.id_bytes}")


def write_token_files(
    docs: DataFrame, output_dir: str, tokenizer_path: str, token_format: TokenFormat
) -> DataFrame:
    """Write one file per partition, and return each ``doc_id`` with its ``path`` and ``position``.

    ``output_dir`` must be accessible to all executors. Special token strings are encoded as
    ordinary text, and a text that still produces the separator id raises an error. Null or empty
    text is written as a single separator. Files are moved into place once complete and named by
    content hash, so task retries are idempotent given the same rows in the same order.
    """
    tokenizer = load_tokenizer(
        docs.sparkSession, tokenizer_path, match_special_tokens=False
    )

    def encode_with_separators(texts: pa.Array) -> memoryview:
        if tokenizer.get().id_limit > 256**token_format.id_bytes:
            raise ValueError(
                f"The vocabulary's ids do not fit into {token_format.id_bytes} bytes"
            )
        ids = tokenizer.get().encode(texts)
        if (ids.values == token_format.separator).any():
            raise ValueError(
                f"The separator {token_format.separator} is also the id of ordinary text"
            )
        return (
            np.insert(ids.values, ids.offsets[1:], token_format.separator)
            .astype(token_format.dtype)
            .data
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        fs, root = _resolve_filesystem(output_dir)
        fs.create_dir(root)
        temp_path = f"{root}/_{uuid.uuid4().hex}"
        digest = xxhash.xxh3_64()
        doc_ids = []
        with fs.open_output_stream(temp_path) as stream:
            for batch in split_batches(chain([first_batch], batches)):
                content = encode_with_separators(batch["text"])
                stream.write(content)
                digest.update(content)
                doc_ids += batch["doc_id"].to_pylist()
        file_name = (
            f"part-{TaskContext.get().partitionId():05d}-{digest.hexdigest()}.bin"
        )
        fs.move(temp_path, f"{root}/{file_name}")
        paths = pa.repeat(f"{output_dir.rstrip('/')}/{file_name}", len(doc_ids))
        columns = [pa.array(doc_ids, pa.int64()), paths, np.arange(len(doc_ids))]
        yield pa.record_batch(columns, ["doc_id", "path", "position"])

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return materialize(
        texts.mapInArrow(write_partition, "doc_id bigint, path string, position bigint")
    )


def list_token_files(
    spark: SparkSession, input_dir: str, pattern: str = "*.bin"
) -> DataFrame:
    """Recursively list matching files in ``input_dir`` with ``path`` and ``length`` in bytes."""
    reader = spark.read.options(pathGlobFilter=pattern, recursiveFileLookup=True)
    return reader.load(input_dir, format="binaryFile").select("path", "length")


def count_tokens(
    files: DataFrame, token_format: TokenFormat, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Count the tokens of each document in ``files``, the output of ``list_token_files``.

    Returns one row per document with the file ``path``, its zero-based ``position`` in the file,
    the ``start`` index of its first id, and ``n_tokens`` excluding the separator. Consecutive
    separators delimit an empty document. Ids after a file's last separator form a document with
    ``terminated`` set to false. Empty files, null and duplicate paths, and the bytes of an
    incomplete trailing id are ignored.

    Blocks of ``block_tokens`` ids are scanned independently, so even a single file parallelises
    across the cluster. A prefix scan over one summary row per block then gives the number of
    preceding documents and the start of the block's first one, which may be many blocks earlier.
    """
    blocks = materialize(
        _find_document_ends(
            _split_into_blocks(files, token_format, block_tokens), token_format
        )
    )
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = blocks.select(
        "path",
        "first",
        coalesce(F.sum("n_ends").over(preceding_window), lit(0)).alias(
            "documents_before"
        ),
        coalesce(F.max("last_end").over(preceding_window), lit(-1)).alias("end_before"),
    )
    previous_ends = F.slice(array_prepend("ends", col("end_before")), 1, col("n_ends"))
    bounds = arrays_zip(previous_ends.alias("previous"), col("ends").alias("end"))
    return (
        blocks.join(block_offsets, ["path", "first"])
        .select(
            "path",
            "size",
            "documents_before",
            posexplode(bounds).alias("place", "bound"),
        )
        .selectExpr(
            "path",
            "documents_before + place AS position",
            "bound.previous + 1 AS start",
            "bound.end - bound.previous - 1 AS n_tokens",
            "bound.end < size AS terminated",
        )
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path. Arrow requires the URI escaping that Spark omits."""
    return FileSystem.from_uri(
        quote(path, safe="/:@") if ":/" in path else os.path.abspath(path)
    )


def _split_into_blocks(
    files: DataFrame, token_format: TokenFormat, block_tokens: int
) -> DataFrame:
    """Split each file of ``size`` ids into blocks with the index range ``[first, stop)``."""
    file_sizes = files.selectExpr("path", f"length DIV {token_format.id_bytes} AS size")
    block_starts = sequence(lit(0), col("size") - 1, lit(block_tokens))
    blocks = (
        file_sizes.where("path IS NOT NULL AND size > 0")
        .distinct()
        .withColumn("first", explode(block_starts))
        .withColumn("stop", least("size", col("first") + block_tokens))
    )
    return blocks.repartition(blocks.count() // _BLOCKS_PER_TASK + 1, "path", "first")


def _find_document_ends(blocks: DataFrame, token_format: TokenFormat) -> DataFrame:
    """Add each block's document end indexes: the separators, plus EOF for an unterminated file."""

    def scan_block(path: str, size: int, first: int, stop: int) -> np.ndarray:
        fs, file_path = _resolve_filesystem(path)
        with fs.open_input_file(file_path) as file:
            content = file.read_at(
                (stop - first) * token_format.id_bytes, first * token_format.id_bytes
            )
        is_separator = (
            np.frombuffer(content, token_format.dtype, stop - first)
            == token_format.separator
        )
        ends = first + np.flatnonzero(is_separator)
        return np.append(ends, size) if stop == size and not is_separator[-1] else ends

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, block in enumerate(batch.to_pylist()):
                ends = scan_block(**block)
                ends_array = Ragged.from_lengths(ends, [len(ends)]).to_arrow()
                yield batch.slice(row_index, 1).append_column("ends", ends_array)

    schema = "path string, size bigint, first bigint, stop bigint, ends array<bigint>"
    summary_columns = {"n_ends": F.size("ends"), "last_end": array_max("ends")}
    return blocks.mapInArrow(scan_partition, schema).withColumns(summary_columns)
