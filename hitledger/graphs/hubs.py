"""Salted edge joins for graphs skewed by high-degree nodes (hubs), such as a home page."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from hitledger.settings import get_min_slice_rows
from hitledger.sources.scratch import Workspace


class ShardedEdges:
    """Edges checkpointed in a workspace, with each hub's edges sharded to reduce join skew."""

    def __init__(self, edges: DataFrame, workspace: Workspace) -> None:
        self._edges = workspace.keep(edges)
        self._hubs = _find_hubs(self._edges, workspace)
        if self._hubs is not None:
            shard = pmod(xxhash64("dst"), "shards")
            sharded = self._with_shard_count(self._edges, "src").withColumn(
                "shard", shard
            )
            self._edges = workspace.keep(sharded.drop("shards"))

    def leaving(self, nodes: DataFrame, join_hint: str | None = None) -> DataFrame:
        """Join each ``node`` to its outgoing edges, applying ``join_hint`` if given."""
        join_conditions = [col("node") == col("src")]
        if self._hubs is not None:
            shard_ids = explode(sequence(lit(0), col("shards") - 1))
            nodes = self._with_shard_count(nodes, "node").withColumn(
                "mirror", shard_ids
            )
            join_conditions.append(col("mirror") == col("shard"))
        return (nodes.hint(join_hint) if join_hint else nodes).join(
            self._edges, join_conditions
        )

    def _with_shard_count(self, df: DataFrame, node_col: str) -> DataFrame:
        return df.join(self._hubs.toDF(node_col, "shards"), node_col, "left").fillna(
            {"shards": 1}
        )


def _find_hubs(edges: DataFrame, workspace: Workspace) -> DataFrame | None:
    """Return shard counts for nodes with too many edges for one task, or None if there are none."""
    rows_per_shard = get_min_slice_rows(edges.sparkSession)
    if edges.count() <= rows_per_shard:
        return None
    shard_count = ceil(count("*") / rows_per_shard).alias("shards")
    hubs = workspace.keep(edges.groupBy("src").agg(shard_count).where("shards > 1"))
    return None if hubs.isEmpty() else hubs
