"""A log-frequency Bloom filter stored as a table of shards and probed by broadcast or shuffle.

A broadcast passes through the driver and is copied to every Python worker, so it is used only
for filters within the session's broadcast threshold. Larger filters stay in their table and are
probed through a shuffle exchange: texts are staged in blocks, and each block sends its distinct
keys to the racks (ranges of consecutive shards) that hold them. Each request is one row per block
and rack, and its response has one byte per key. A hot key is therefore shuffled only once per
block and cannot cause skew, and a task holds one block or one rack at a time. Responses are
cogrouped with the staged blocks, so no text is shuffled.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    explode,
    expr,
    floor,
    length,
    lit,
    octet_length,
    rand,
    sequence,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from hitledger.functions.arrays import constant_array
from hitledger.llm import bloom
from hitledger.llm.arrays import Ragged, find_run_starts
from hitledger.llm.corpus import text_or_empty
from hitledger.llm.tasks import apply_to_text, slice_by_size, low_footprint_config
from hitledger.settings import get_broadcast_threshold
from hitledger.sources.scratch import materialize, staged, staged_in_buckets

# Bytes added to each row's text size when sizing blocks, which bounds the rows per block.
_ROW_OVERHEAD = 64
# Blocks per rack replica (lane). Replication keeps parallelism high with many blocks and few racks.
_BLOCKS_PER_LANE = 16

KeyFunction = Callable[[pa.Array], Ragged]
ScoreFunction = Callable[[Ragged], pa.Array]


@dataclass(frozen=True)
class ProbeLimits:
    """Maximum filter size to broadcast and target rack and block sizes, in bytes.

    A filter above the session's ``spark.sql.autoBroadcastJoinThreshold`` is never broadcast.
    """

    broadcast_bytes: int = 256 * 1024 * 1024
    rack_bytes: int = 64 * 1024 * 1024
    block_bytes: int = 8 * 1024 * 1024


@dataclass(frozen=True)
class StoredFilter:
    """A table holding the ``words`` of each non-empty ``shard``, and their total size."""

    table: DataFrame
    shards: int
    size_bytes: int

    @classmethod
    def store(cls, table: DataFrame, num_shards: int) -> "StoredFilter":
        stored = materialize(table.withColumn("bytes", length("words")))
        return cls(
            stored.drop("bytes"), num_shards, stored.agg(F.sum("bytes")).first()[0] or 0
        )

    def with_score(
        self,
        docs: DataFrame,
        key_func: KeyFunction,
        score_func: ScoreFunction,
        limits: ProbeLimits,
    ) -> DataFrame:
        """Add ``score`` by applying ``score_func`` to the levels of each text's ``key_func`` keys."""
        if self.size_bytes <= min(
            limits.broadcast_bytes, get_broadcast_threshold(docs.sparkSession)
        ):
            return self._by_broadcast(docs, key_func, score_func)
        return self._by_exchange(docs, key_func, score_func, limits)

    def _by_broadcast(
        self, docs: DataFrame, key_func: KeyFunction, score_func: ScoreFunction
    ) -> DataFrame:
        full_filter = _load_shards(
            _words_by_shard(self.table.toArrow()), range(self.shards), self.shards
        )
        broadcast_filter = docs.sparkSession.sparkContext.broadcast(full_filter)

        def score(texts: pa.Array) -> pa.Array:
            keys = key_func(texts)
            codes, distinct_keys = pd.factorize(keys.values)
            return score_func(
                keys.holding(broadcast_filter.value.probe(distinct_keys)[codes])
            )

        return docs.withColumn("score", apply_to_text(score, "double"))

    def _by_exchange(
        self,
        docs: DataFrame,
        key_func: KeyFunction,
        score_func: ScoreFunction,
        limits: ProbeLimits,
    ) -> DataFrame:
        spark = docs.sparkSession
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        max_shards_per_rack = limits.rack_bytes * self.shards // max(self.size_bytes, 1)
        shards_per_rack = max(
            min(max_shards_per_rack, self.shards // num_partitions), 1
        )
        block_rows, num_blocks = _assign_blocks(docs, limits.block_bytes)
        # Stage the blocks so that a retried task reads the same rows for its block.
        with low_footprint_config(spark), staged_in_buckets(
            block_rows, "block", num_blocks
        ) as staged_rows:
            return self._scored(
                staged_rows, key_func, score_func, shards_per_rack, num_blocks
            )

    def _scored(
        self,
        block_rows: DataFrame,
        key_func: KeyFunction,
        score_func: ScoreFunction,
        shards_per_rack: int,
        num_blocks: int,
    ) -> DataFrame:
        """Return the fields of each ``row`` with its ``score``. ``num_blocks`` is approximate."""
        num_shards = self.shards

        def build_requests(block: pa.Table) -> pa.Table:
            keys = np.sort(_block_keys(_block_texts(block), key_func).values)
            distinct_keys = keys[find_run_starts(keys)]
            rack_ids = bloom.assign_shards(distinct_keys, num_shards) // shards_per_rack
            starts = find_run_starts(rack_ids)
            keys_by_rack = Ragged(
                distinct_keys.view(np.int64), np.append(starts, len(distinct_keys))
            )
            columns = [
                pa.repeat(block["block"][0], len(starts)),
                rack_ids[starts],
                keys_by_rack.to_arrow(),
            ]
            return pa.table(columns, ["block", "rack", "keys"])

        def score(block: pa.Table, responses: pa.Table) -> pa.Table:
            # Rack ids increase with the key, so sorted responses align with the sorted distinct keys.
            levels = Ragged.from_arrow(
                responses.sort_by("rack")["levels"].combine_chunks()
            ).values
            texts = _block_texts(block)
            key_levels = _expand_levels(levels, _block_keys(texts, key_func))
            scores = [
                score_func(key_levels.between(rows.start, rows.stop))
                for rows in slice_by_size(texts)
            ]
            return pa.table({"row": block["row"], "score": pa.concat_arrays(scores)})

        blocks = block_rows.groupBy("block")
        requests = blocks.applyInArrow(
            build_requests, "block bigint, rack bigint, keys array<bigint>"
        )
        output_schema = StructType(
            [block_rows.schema["row"], StructField("score", DoubleType())]
        )
        row = col("row").withField("score", col("score")).alias("row")
        # Stage the small responses to free the requests' disk space before writing the scored texts.
        with staged(
            block_rows.sparkSession,
            self._answers(requests, shards_per_rack, num_blocks),
        ) as responses:
            scored = blocks.cogroup(responses.groupBy("block")).applyInArrow(
                score, output_schema
            )
            return materialize(scored.select(row).select("row.*"))

    def _answers(
        self, requests: DataFrame, shards_per_rack: int, num_blocks: int
    ) -> DataFrame:
        """Look up ``levels`` for each request's keys, streaming a rack's requests after its shards."""
        num_shards = self.shards
        num_replicas = (
            num_blocks * shards_per_rack // (num_shards * _BLOCKS_PER_LANE) + 1
        )

        def probe_racks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rack_id, words, rack_filter = None, {}, None
            for batch in batches:
                rack_ids = batch["rack"].to_numpy()
                for start, stop in pairwise([*find_run_starts(rack_ids), len(batch)]):
                    if rack_ids[start] != rack_id:
                        rack_id = rack_ids[start]
                        words = {}
                        rack_filter = None
                    words |= _words_by_shard(batch[start:stop])
                    request_batch = (
                        batch[start:stop].select(["block", "rack", "keys"]).drop_null()
                    )
                    if not len(request_batch):
                        continue
                    if rack_filter is None:
                        shard_ids = range(
                            rack_id * shards_per_rack, (rack_id + 1) * shards_per_rack
                        )
                        words, rack_filter = {}, _load_shards(
                            words, shard_ids, num_shards
                        )
                    keys = Ragged.from_arrow(request_batch["keys"])
                    levels = keys.holding(
                        rack_filter.probe(keys.values.view(np.uint64))
                    )
                    yield request_batch.drop_columns("keys").append_column(
                        "levels", levels.to_arrow()
                    )

        replicated_shards = self.table.select(
            "*",
            expr(f"shard DIV {shards_per_rack}").alias("rack"),
            explode(sequence(lit(0), lit(num_replicas - 1))).alias("lane"),
        )
        # Give each rack replica its own partition; hash partitioning would cause collisions.
        partition_id = (col("rack") * num_replicas + col("lane")).cast("int")
        return (
            requests.withColumn("lane", col("block") % num_replicas)
            .unionByName(replicated_shards, allowMissingColumns=True)
            .repartitionById(
                -(-num_shards // shards_per_rack) * num_replicas, partition_id
            )
            .sortWithinPartitions("rack", asc_nulls_first("block"))
            .select("block", "rack", "keys", "shard", "words")
            .mapInArrow(probe_racks, "block bigint, rack bigint, levels array<tinyint>")
        )


def _assign_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Assign each ``row`` to a ``block`` of about ``block_bytes``, and also return the block count.

    Cumulative sizes give each partition a byte range, and its rows are randomly distributed over
    the blocks in that range. The size estimates affect only block balance, never the scores.
    """
    partition_id = spark_partition_id()
    size_expr = F.sum(octet_length(text_or_empty()) + _ROW_OVERHEAD)
    partition_sizes = dict(docs.groupBy(partition_id).agg(size_expr).collect())
    num_partitions = max(partition_sizes, default=0) + 1
    offsets = list(
        accumulate(
            (partition_sizes.get(index, 0) for index in range(num_partitions)),
            initial=0,
        )
    )
    bounds = constant_array(offsets, LongType())
    start = bounds[partition_id % num_partitions]
    stop = bounds[partition_id % num_partitions + 1]
    block = floor((start + rand(seed=0) * (stop - start)) / block_bytes)
    block_rows = docs.select(struct("*").alias("row"), block.alias("block"))
    return block_rows, offsets[-1] // block_bytes + 1


def _words_by_shard(rows: pa.Table | pa.RecordBatch) -> dict[int, bytes]:
    shard_rows = rows.select(["shard", "words"]).drop_null()
    return dict(zip(shard_rows["shard"].to_pylist(), shard_rows["words"].to_pylist()))


def _load_shards(
    words: dict[int, bytes], shard_ids: range, num_shards: int
) -> bloom.FilterShards:
    shard_arrays = [
        np.frombuffer(words.get(shard_id, bytes(8)), np.uint64)
        for shard_id in shard_ids
    ]
    return bloom.FilterShards(shard_arrays, shard_ids.start, num_shards)


def _expand_levels(levels: np.ndarray, keys: Ragged) -> Ragged:
    """Map the levels of the sorted distinct keys back to every key occurrence."""
    order = _argsort_keys(keys.values)
    repeats = np.diff(find_run_starts(keys.values[order]), append=len(order))
    expanded = np.empty(len(order), levels.dtype)
    expanded[order] = np.repeat(levels, repeats)
    return keys.holding(expanded)


def _argsort_keys(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort unsigned keys in ascending order.

    Sorting values is much faster than ``argsort``, so indices are packed into the keys' low bits.
    For hashes this leaves few keys out of order, which a stable sort fixes in about one pass.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = np.bitwise_and(packed, index_mask, out=packed).view(np.int64)
    return order[np.argsort(keys[order], kind="stable")]


def _block_texts(block: pa.Table) -> pa.Array:
    return block["row"].combine_chunks().field("text").fill_null("")


def _block_keys(texts: pa.Array, key_func: KeyFunction) -> Ragged:
    parts = [key_func(texts[rows]) for rows in slice_by_size(texts)]
    lengths = np.concatenate([part.lengths for part in parts])
    return Ragged.from_lengths(np.concatenate([part.values for part in parts]), lengths)
