"""Pairwise comparison of the rows within each group, using tasks of bounded size.

A group is split into blocks, and each pair of blocks forms a tile. Each pair of rows is compared
in exactly one tile, and a large group's tiles are distributed across the cluster. Pairs exist
only as arrays of row indices inside a task, in chunks of bounded size.

Rows already known to match each other form a group's core. Core rows are never compared with each
other, so the cost of a huge group of near duplicates is linear in its size.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from hitledger.llm.arrays import Ragged, find_run_starts
from hitledger.sources.scratch import Workspace

_TILE_COLUMNS = ("group", "low_block", "high_block")
_PAIRS_PER_CHUNK = 65_536

Pairs = tuple[np.ndarray, np.ndarray]


def tiled(
    small: DataFrame, large: DataFrame, share: Column, work: Workspace
) -> DataFrame:
    """Replicate each ``node`` of a ``group`` to its tiles, sorted as ``rebatch_by_tile`` requires.

    Each group in ``small`` is a single tile. ``large`` is read twice and also needs an ``in_core``
    column. ``share`` is the fraction of a block that each of its rows occupies.
    """

    def count_blocks(condition: Column) -> Column:
        return least(ceil(F.sum(when(condition, share))), count_if(condition))

    in_core = col("in_core")
    outer_blocks = col("outer_blocks")
    core_blocks = col("core_blocks")
    block_counts = large.groupBy("group").agg(
        count_blocks(~in_core).alias("outer_blocks"),
        count_blocks(in_core).alias("core_blocks"),
    )
    node_hash = xxhash64("node")
    block = when(in_core, outer_blocks + pmod(node_hash, core_blocks)).otherwise(
        pmod(node_hash, outer_blocks)
    )
    replicated_rows = (
        large.join(work.keep(block_counts.where(outer_blocks > 0)), "group")
        .withColumn("block", block)
        .withColumn(
            "partners",
            when(in_core, outer_blocks).otherwise(outer_blocks + core_blocks),
        )
        .withColumn("other", explode(sequence(lit(0), col("partners") - 1)))
        .select(*small.columns, "block", "other")
    )
    tile_keys = {
        "low_block": least("block", "other"),
        "high_block": greatest("block", "other"),
    }
    return (
        small.withColumns({"block": lit(0), "other": lit(0)})
        .union(replicated_rows)
        .withColumns(tile_keys)
        .drop("other")
        .repartition(*_TILE_COLUMNS)
        .sortWithinPartitions(*_TILE_COLUMNS, "block", "node")
    )


def rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows of a ``tiled`` partition so that no tile spans two batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_start = tile_bounds(rows)[-2]
        if last_start:
            yield rows[:last_start]
        pending = [rows[last_start:]]
    yield from pending


def tile_bounds(rows: pa.RecordBatch) -> np.ndarray:
    """Return the start offset of each tile, followed by the end offset of the last one."""
    return np.append(
        find_run_starts(*(rows[name].to_numpy() for name in _TILE_COLUMNS)), len(rows)
    )


def comparison_ranges(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """For each row, return the start index and count of the later rows to compare it with."""
    low, high, block = (
        rows[name].to_numpy() for name in ("low_block", "high_block", "block")
    )
    tiles = Ragged(block == low, tile_bounds(rows))
    stops = tiles.offsets[1:][tiles.rows]
    high_starts = (tiles.offsets[:-1] + tiles.sums().astype(np.int64))[tiles.rows]
    cross_block_starts = np.where(block == low, high_starts, stops)
    starts = np.where(low == high, np.arange(len(rows)) + 1, cross_block_starts)
    return starts, stops - starts


def iter_pair_chunks(starts: np.ndarray, counts: np.ndarray) -> Iterator[Pairs]:
    """Yield chunks of the row index pairs described by ``comparison_ranges``."""
    chunk_starts = find_run_starts(np.cumsum(counts) // _PAIRS_PER_CHUNK)
    for start, stop in pairwise([*chunk_starts, len(counts)]):
        right_indices = Ragged.ranges(starts[start:stop], counts[start:stop])
        yield start + right_indices.rows, right_indices.values


class UnionFind:
    """Disjoint sets of nodes, addressed by row index. Each set's root is its smallest node id."""

    def __init__(self, node_ids: np.ndarray) -> None:
        self._order = np.argsort(node_ids, kind="stable")
        self._nodes = node_ids
        self._ranks = np.argsort(self._order)
        self._parents = np.arange(len(node_ids))

    def apart(self, left: np.ndarray, right: np.ndarray) -> Pairs:
        """Return the pairs whose rows are still in different sets."""
        roots_differ = (
            self._parents[self._ranks[left]] != self._parents[self._ranks[right]]
        )
        return left[roots_differ], right[roots_differ]

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        left, right = self.apart(left, right)
        while len(left):
            roots = self._parents[self._ranks[left]], self._parents[self._ranks[right]]
            np.minimum.at(self._parents, np.maximum(*roots), np.minimum(*roots))
            while (
                (grandparents := self._parents[self._parents]) != self._parents
            ).any():
                self._parents = grandparents
            left, right = self.apart(left, right)

    def linked_rows(self) -> np.ndarray:
        """Return the indices of rows in sets with more than one member."""
        set_ids = self._parents[self._ranks]
        return np.flatnonzero(np.bincount(set_ids)[set_ids] > 1)

    def roots(self, rows: np.ndarray) -> np.ndarray:
        return self._nodes[self._order[self._parents[self._ranks[rows]]]]
