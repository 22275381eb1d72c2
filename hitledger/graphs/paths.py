"""Breadth-first search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hitledger.graphs.hubs import ShardedEdges
from hitledger.sources.scratch import Workspace, materialize

_LEVELS_PER_TABLE = 8


def shortest_paths(edges: DataFrame, start: str) -> DataFrame:
    """Return each node reachable from ``start`` with its ``depth`` and predecessor (``via``).

    Ties are broken by the smallest predecessor. The search depth is unbounded.
    """
    depth = 0
    visited = frontier = edges.sparkSession.sql(
        "VALUES (:start, 0, string(NULL)) AS start(node, depth, via)", {"start": start}
    )
    with Workspace() as graph_ws, Workspace() as level_ws:
        out_edges = ShardedEdges(edges.select("src", "dst"), graph_ws)
        while True:
            depth += 1
            frontier = level_ws.keep(
                out_edges.leaving(frontier)
                .groupBy(col("dst").alias("node"))
                .agg(lit(depth).alias("depth"), F.min("src").alias("via"))
                .join(visited, "node", "left_anti")
            )
            if frontier.isEmpty():
                return materialize(visited)
            visited = visited.unionByName(frontier)
            if depth % _LEVELS_PER_TABLE == 0:
                visited = level_ws.supersede(visited)
                frontier = visited.where(col("depth") == depth)
