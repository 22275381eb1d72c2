"""Connected components and community detection for undirected graphs.

Both use graph contraction, as in Boruvka's algorithm. At each level, nodes select a neighbour as
their parent, each resulting tree is merged into its root, and the contracted graph becomes the
next level. Nodes merge only along edges, so every group is connected.

Every join is between a scan or join output and a table with one row per key. This plan shape lets
adaptive query execution (AQE) split the skewed partition of a hub or a very large group.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, xxhash64

from hitledger.sources.scratch import Workspace, materialize, staged

_HOPS_PER_STAGE = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with a ``group`` identifying its connected component.

    A node's parent is its smallest neighbour, if smaller than the node itself. Every node merges
    within two levels, so the number of levels is logarithmic even for a long chain.
    """

    def select_min_neighbours(
        graph: DataFrame, workspace: Workspace
    ) -> DataFrame | None:
        parents = workspace.keep(
            graph.where("dst < src")
            .groupBy("src")
            .agg(F.min("dst"))
            .toDF("child", "parent")
        )
        return None if parents.isEmpty() else parents

    with staged(edges.sparkSession, _to_undirected(edges)) as undirected_edges:
        return _contract_graph(undirected_edges, select_min_neighbours)


def communities(edges: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Assign each ``node`` to a community (``group``) by greedily optimising weighted modularity.

    A node's parent is the neighbour with the highest modularity gain, provided that neighbour
    ranks higher by weighted degree. Merging stops when a level's estimated gain is at most
    ``tolerance``.
    """

    def select_max_gain_neighbours(
        graph: DataFrame, workspace: Workspace
    ) -> DataFrame | None:
        degrees = workspace.keep(
            graph.groupBy("src").agg(F.sum("weight").alias("degree"))
        )
        expected_weight = col("degree") / total_weight * col("dst_degree")
        gain = (2 * (col("weight") - expected_weight) / total_weight).alias("gain")
        # Break ties by hash; using names would merge a chain of numbered pages into a single tree.
        src_rank = struct("degree", xxhash64("src"), "src")
        dst_rank = struct("dst_degree", xxhash64("dst"), "dst").alias("rank")
        parents = workspace.keep(
            graph.where("src <> dst")
            .join(degrees, "src")
            .join(degrees.toDF("dst", "dst_degree"), "dst")
            .groupBy("src", "degree")
            .agg(F.max(struct(gain, dst_rank)).alias("best"))
            .where((col("best.gain") > 0) & (src_rank < col("best.rank")))
            .selectExpr("src AS child", "best.rank.dst AS parent", "best.gain")
        )
        estimated_gain = parents.agg(F.sum("gain")).first()[0] or 0
        return parents.drop("gain") if estimated_gain > tolerance else None

    with staged(edges.sparkSession, _to_undirected(edges)) as undirected_edges:
        total_weight = float(undirected_edges.agg(F.sum("weight")).first()[0] or 1)
        return _contract_graph(undirected_edges, select_max_gain_neighbours)


def _to_undirected(edges: DataFrame) -> DataFrame:
    return _merged(
        edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)", "weight")
    )


def _merged(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _contract_graph(
    graph: DataFrame, select_parents: Callable[[DataFrame, Workspace], DataFrame | None]
) -> DataFrame:
    """Merge nodes into their parents, which must form a forest, until no parents are selected.

    Each level's checkpoint is deleted once the next is written; only the final result is retained.
    """
    groups = graph.selectExpr("src AS node", "src AS group").distinct()
    with Workspace() as graph_ws, Workspace() as roots_ws, Workspace() as level_ws:
        while (parents := select_parents(graph, level_ws)) is not None:
            roots = _find_roots(parents, roots_ws.enter_context(Workspace()))
            groups = _relabel(groups, "group", roots)
            graph = graph_ws.supersede(
                _merged(_relabel(_relabel(graph, "src", roots), "dst", roots))
            )
            level_ws.close()
        return materialize(groups)


def _find_roots(parents: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each child to its root by pointer jumping. Each stage multiplies the distance covered."""
    while True:
        ancestors = parents
        for _ in range(_HOPS_PER_STAGE):
            ancestors = _relabel(
                ancestors.withColumn("below", col("parent")), "parent", parents
            )
        ancestors = workspace.supersede(ancestors)
        parents = ancestors.drop("below")
        if ancestors.where("parent <> below").isEmpty():
            return parents


def _relabel(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its parent, if it has one."""
    return (
        df.join(parents.toDF("_old", "_new"), col(column) == col("_old"), "left")
        .withColumn(column, coalesce("_new", column))
        .drop("_old", "_new")
    )
