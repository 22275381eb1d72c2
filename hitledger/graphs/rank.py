"""Weighted PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, monotonically_increasing_id, when

from hitledger.graphs.hubs import ShardedEdges
from hitledger.sources.scratch import Workspace, materialize

_TELEPORT_NODE = -1
_ITERATIONS_PER_STAGE = 7


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each node's ``score`` after ``iterations`` steps from a uniform distribution.

    A node sends the fraction ``damping`` of its score along its outgoing edges in proportion to
    their weights. The rest, or all of it for a dangling node, is spread uniformly over all nodes.
    """
    with Workspace() as graph_ws, Workspace() as scores_ws:
        edges = graph_ws.keep(edges)
        nodes = graph_ws.keep(_index_nodes(edges))
        num_nodes = max(nodes.count(), 1)
        transitions = ShardedEdges(
            _build_transition_matrix(edges, nodes, num_nodes, damping), graph_ws
        )
        scores = edges.sparkSession.sql(
            f"VALUES ({_TELEPORT_NODE}L, 1 / {num_nodes}) AS pool(node, score)"
        )
        updated_score = F.sum(col("score") * col("share")).alias("score")
        # The first iteration distributes the initial scores from the teleport node.
        for iteration in range(iterations + 1):
            if iteration and iteration % _ITERATIONS_PER_STAGE == 0:
                scores = scores_ws.supersede(scores)
            # A shuffle join reuses the previous iteration's partitioning and one matrix shuffle.
            contributions = transitions.leaving(scores, "shuffle_hash")
            scores = contributions.groupBy(col("dst").alias("node")).agg(updated_score)
        return materialize(
            scores.join(nodes, "node").select(col("name").alias("node"), "score")
        )


def _index_nodes(edges: DataFrame) -> DataFrame:
    """Assign numeric IDs to shuffle instead of names. Sorting keeps IDs stable on task retry."""
    return (
        edges.selectExpr("stack(2, src, weight, dst, NULL) AS (name, weight)")
        .groupBy("name")
        .agg(F.sum("weight").alias("out_weight"))
        .sortWithinPartitions("name")
        .withColumn("node", monotonically_increasing_id())
    )


def _build_transition_matrix(
    edges: DataFrame, nodes: DataFrame, num_nodes: int, damping: float
) -> DataFrame:
    """Build the transition matrix as ``(src, dst, share)`` rows keyed by node ID.

    The teleport mass depends on all scores, so computing it would take an extra job per iteration.
    Instead, a virtual teleport node holds it and sends its value to every node. Each contribution
    to a node also credits the teleport node with the portion that node will redistribute next.
    """
    teleport_share = when(isnull("out_weight"), 1.0).otherwise(1 - damping) / num_nodes
    dst_nodes = nodes.select("name", "node", teleport_share).toDF("to", "dst", "spread")
    edge_transitions = (
        edges.selectExpr("src AS name", "dst AS to", "weight")
        .join(nodes, "name")
        .join(dst_nodes, "to")
        .select("node", "dst", damping * col("weight") / col("out_weight"), "spread")
    )
    from_teleport = dst_nodes.select(lit(_TELEPORT_NODE), "dst", lit(1.0), "spread")
    node_transitions = edge_transitions.union(from_teleport).toDF(
        "src", "dst", "share", "spread"
    )
    stack_expr = (
        f"stack(2, dst, share, {_TELEPORT_NODE}L, share * spread) AS (dst, share)"
    )
    transitions = node_transitions.selectExpr("src", stack_expr)
    return transitions.groupBy("src", "dst").agg(F.sum("share").alias("share"))
