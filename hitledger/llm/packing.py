"""Pack documents into fixed-length training sequences with hierarchical best-fit bin packing.

Chunks are hash-partitioned into groups of bounded size, and each group is packed with best-fit
decreasing. Nearly full bins are closed. Open bins that could still merge move up a tree, where they
are packed as items together with those of the sibling groups, and so on up to the root. Packing
uses only ids and lengths.

No limit is enforced, but few bins move up: best fit leaves no room for the emptiest bin within its
own group, and hash-partitioned groups have similar length distributions.
"""

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from hitledger.llm.arrays import Ragged
from hitledger.llm.tasks import map_texts
from hitledger.llm.tokenizer import load_tokenizer
from hitledger.sources.scratch import materialize

SEQUENCE_TOKENS = 2048

_ID_TYPE = np.dtype("<u4")
_PLACEMENT_SCHEMA = (
    "group bigint, item bigint, bin bigint, offset bigint, load bigint, is_open boolean"
)


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split it only if it exceeds ``capacity`` tokens.

    A document's first chunk holds the remainder, and its other chunks are full. Each row has
    ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``tokens``, the ids as little-endian unsigned 32-bit integers. A null or empty
    text yields one chunk containing only ``end_id``.
    """
    tokenizer = load_tokenizer(docs.sparkSession, tokenizer_path)

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids = tokenizer.get().encode(batch["text"])
        flat_ids = np.insert(token_ids.values, token_ids.offsets[1:], end_id).astype(
            _ID_TYPE
        )
        num_full_chunks, remainder = np.divmod(token_ids.lengths, capacity)
        chunks = Ragged.ranges(np.zeros(len(token_ids), np.int64), num_full_chunks + 1)
        first_length = (remainder + 1)[chunks.rows]
        lengths = np.where(chunks.values == 0, first_length, capacity)
        offsets = pa.array(np.r_[0, np.cumsum(lengths)] * _ID_TYPE.itemsize, pa.int32())
        buffers = [None, offsets.buffers()[1], pa.py_buffer(flat_ids)]
        columns = {
            "doc_id": batch["doc_id"].take(chunks.rows),
            "piece": chunks.values.astype(np.int32),
            "start": first_length + chunks.values * capacity - lengths,
            "length": lengths,
            "tokens": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
        return pa.record_batch(columns)

    schema = "doc_id bigint, piece int, start bigint, length bigint, tokens binary"
    return map_texts(
        docs.select(col("doc_id").cast("bigint"), "text"), chunk_batch, schema
    )


def with_placement(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_size: int = 32_768,
    fan_in: int = 16,
    fill_threshold: float = 0.99,
) -> DataFrame:
    """Bin-pack the rows by ``length``, adding ``sequence_id`` and ``offset``.

    A sequence's chunks are contiguous from offset 0 and total at most ``capacity``. Every row is
    placed, including duplicates, and chunks of equal length are placed in row order. A null
    length is treated as 0; a negative length or one above ``capacity`` raises an error.

    Each group has about ``group_size`` items, and each tree node combines ``fan_in`` groups.
    A bin is closed once its fill ratio reaches ``fill_threshold``. An underfull bin is closed
    only when no other open bin, from any group, fits in its remaining capacity.
    """
    size = coalesce(col("length").cast("bigint"), lit(0)).alias("size")
    row = struct("*").alias("row")
    indexed = materialize(
        chunks.select(row, size, monotonically_increasing_id().alias("item"))
    )
    num_groups = indexed.count() // group_size + 1
    items = indexed.select(
        pmod(xxhash64("item"), num_groups).alias("group"), "item", "size"
    )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("item", "ascending")])
        item_ids = group["item"].to_numpy()
        bins, offsets, loads = pack_best_fit(group["size"].to_numpy(), capacity)
        is_open = (bins == np.arange(len(item_ids))) & (
            loads < fill_threshold * capacity
        )
        columns = [group["group"], item_ids, item_ids[bins], offsets, loads, is_open]
        return pa.table(columns, ["group", "item", "bin", "offset", "load", "is_open"])

    def assign_bins(items: DataFrame, num_groups: int) -> DataFrame:
        """Return each item's final ``bin`` and ``offset``. A bin takes the id of its first item."""
        packed = items.groupBy("group").applyInArrow(pack_group, _PLACEMENT_SCHEMA)
        if num_groups == 1:
            return packed.select("item", "bin", "offset")
        packed = materialize(packed)
        open_bins = packed.where("is_open")
        # Loads only increase, so a bin that cannot fit the least-loaded one can never merge.
        min_load = open_bins.agg(F.min("load")).first()[0] or 0
        mergeable_bins = open_bins.where(col("load") + min_load <= capacity).selectExpr(
            f"group DIV {fan_in} AS group", "bin AS item", "load AS size"
        )
        parent_bins = assign_bins(mergeable_bins, -(-num_groups // fan_in)).toDF(
            "bin", "outer_bin", "shift"
        )
        return packed.join(parent_bins, "bin", "left").selectExpr(
            "item",
            "coalesce(outer_bin, bin) AS bin",
            "offset + coalesce(shift, 0) AS offset",
        )

    passthrough_columns = chunks.drop("sequence_id", "offset").columns
    return indexed.join(assign_bins(items, num_groups), "item").select(
        *(col("row")[name].alias(name) for name in passthrough_columns),
        col("bin").alias("sequence_id"),
        "offset",
    )


def assemble_sequences(placed_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``tokens``, chunk ``doc_ids`` and ``offsets``."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "tokens")))
    return placed_chunks.groupBy("sequence_id").agg(
        aggregate(chunks["tokens"], lit(b""), lambda acc, x: concat(acc, x)).alias(
            "tokens"
        ),
        chunks["doc_id"].alias("doc_ids"),
        chunks["offset"].alias("offsets"),
    )


def pack_best_fit(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign each item, in order, to the fullest bin that can fit it.

    A bin's id is the index of the item that opened it. Returns the bin and offset of each
    item, and the load of each bin.
    """
    if ((sizes < 0) | (sizes > capacity)).any():
        raise ValueError(f"Every length must lie between 0 and {capacity}")
    bins, offsets, loads = np.zeros((3, len(sizes)), np.int64)
    open_bins: list[tuple[int, int]] = []
    for item, size in enumerate(sizes.tolist()):
        best_fit = bisect_left(open_bins, (size, 0))
        remaining, bin_id = (
            open_bins.pop(best_fit) if best_fit < len(open_bins) else (capacity, item)
        )
        bins[item], offsets[item], loads[bin_id] = (
            bin_id,
            capacity - remaining,
            capacity - remaining + size,
        )
        if remaining > size:
            insort(open_bins, (remaining - size, bin_id))
    return bins, offsets, loads
