"""Self-join documents on the Jaccard similarity of their word n-grams.

1. Identical texts are deduplicated into one node, which gets a MinHash signature.
2. Nodes that share an LSH band bucket are candidates. Their signatures are compared
   incrementally, and a pair is pruned once it is unlikely to reach the threshold.
3. The remaining pairs are grouped into neighbourhoods, so a text is shuffled once to co-locate
   it with its candidates, rather than once per band or candidate.
4. Within each neighbourhood, the remaining pairs are verified on their full shingle sets.

Buckets and neighbourhoods of any size are split into tiles, and no candidate is dropped to save
work. Pairs are not shuffled: a tile emits one row per node. Large groups of near-duplicates skip
pairwise comparison. Jaccard distance satisfies the triangle inequality, so all texts within half
the maximum distance of their neighbourhood's centroid (its core) are linked to each other, and
those edges only need counting. Only texts outside the core are compared with the rest, at a cost
proportional to the product of the two counts.
"""

from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from hitledger.graphs.grouping import connected_components
from hitledger.llm import minhash, tiles
from hitledger.llm.arrays import Ragged
from hitledger.llm.corpus import select_documents, text_sha256, text_or_empty
from hitledger.llm.minhash import JoinSettings
from hitledger.llm.tasks import map_texts
from hitledger.operators.ranking import top_k_per_group
from hitledger.sources.scratch import Workspace, materialize

# Fixed cost of a row, in shingles. Limits the number of rows per tile when texts are short.
_ROW_OVERHEAD = 256
# Number of texts sampled per centroid. A poor centroid affects run time but not the result.
_CENTROID_SAMPLE_SIZE = 9

EdgeBatches = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]


def cluster_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links``, ``representative`` and ``text_sha256`` per row.

    Two rows are linked if the Jaccard similarity of their shingles is at least the threshold.
    ``n_links`` counts the other rows a row is linked to, including identical texts and duplicate
    rows. A cluster is a connected component, and ``class_id`` is its minimum ``doc_id``, or null
    if all its ids are null. The row with that id, and any duplicate of it, is the cluster's
    ``representative``. Texts shorter than one shingle are linked only if their words match, so
    all null, empty and blank texts form one cluster.
    """
    with Workspace() as workspace:
        nodes = workspace.keep(_nodes(docs, settings))
        small, large = _split_neighbourhoods_by_size(docs, nodes, settings, workspace)
        large = workspace.keep(_with_core_flag(large, settings, workspace))
        edge_counts = workspace.keep(
            _count_tile_edges(
                tiles.tiled(small, large, _block_fraction(settings), workspace),
                settings,
            )
            .unionByName(_count_core_edges(large.where("in_core"), workspace))
            .groupBy("node")
            .agg(F.sum("links").alias("links"), collect_set("root").alias("roots"))
            .withColumn("root", array_min("roots"))
        )
        # Most clusters fit in one tile. Only those that span several tiles need to be merged.
        cross_tile_edges = edge_counts.selectExpr(
            "root AS src", "explode(roots) AS dst", "1 AS weight"
        )
        components = connected_components(cross_tile_edges.where("src <> dst")).toDF(
            "root", "group"
        )
        members = workspace.keep(
            nodes.select("node", "text_sha256", "first_id", "copies")
            .join(edge_counts.join(components, "root", "left"), "node", "left")
            .selectExpr(
                "text_sha256",
                "first_id",
                "coalesce(links, 0) + copies - 1 AS n_links",
                "coalesce(group, root, node) AS group",
            )
        )
        representative = F.min(
            struct(isnull("first_id"), "first_id", "text_sha256")
        ).alias("leader")
        representatives = workspace.keep(members.groupBy("group").agg(representative))
        clusters = materialize(
            members.join(representatives, "group").drop("group", "first_id")
        )
    return (
        docs.select("doc_id", text_sha256().alias("text_sha256"))
        .join(clusters, "text_sha256", "left")
        .selectExpr(
            "doc_id",
            "leader.first_id AS class_id",
            "n_links",
            "doc_id <=> leader.first_id AND text_sha256 = leader.text_sha256 AS representative",
            "text_sha256",
        )
    )


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``left_id``, ``right_id`` and exact ``similarity`` for linked pairs of distinct texts.

    Identical texts are represented by their minimum ``doc_id``, and each pair appears once.
    """
    min_matches = minhash.min_match_thresholds(settings)

    def emit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tiles.rebatch_by_tile(batches):
            for left, right, similarity in _verify_candidate_pairs(
                batch, settings, min_matches
            ):
                ids = [batch["doc_id"].take(left), batch["doc_id"].take(right)]
                yield pa.record_batch([*ids, similarity], ["a", "b", "similarity"])

    with Workspace() as workspace:
        small, large = _split_neighbourhoods_by_size(
            docs, workspace.keep(_nodes(docs, settings)), settings, workspace
        )
        large = large.withColumn("in_core", lit(False))
        tiled = tiles.tiled(small, large, _block_fraction(settings), workspace)
        pairs = tiled.mapInArrow(emit_pairs, "a bigint, b bigint, similarity double")
        ids = sort_array(array("a", "b"))
        return materialize(
            pairs.select(
                ids[0].alias("left_id"), ids[1].alias("right_id"), "similarity"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each cluster, preserving all its columns."""
    return select_documents(
        docs, cluster_near_duplicates(docs, settings).where("representative")
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("bigint"),
        text_sha256().alias("text_sha256"),
        text_or_empty().alias("text"),
    )


def _nodes(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return one row per distinct text, with its node id, signature and LSH bucket per band."""

    def compute_signatures(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = minhash.hash_shingles(batch["text"], settings.shingle_words)
        signatures, buckets = minhash.compute_minhash(shingle_sets, settings)
        band_counts = np.full(len(shingle_sets), settings.bands)
        columns = {
            "doc_id": batch["doc_id"],
            "text_sha256": batch["text_sha256"],
            "shingles": shingle_sets.lengths,
            "signature": pa.array([row.tobytes() for row in signatures], pa.binary()),
            "buckets": Ragged.from_lengths(buckets.ravel(), band_counts).to_arrow(),
        }
        return pa.record_batch(columns)

    signature_schema = "shingles bigint, signature binary, buckets array<bigint>"
    return (
        map_texts(
            _select_texts(docs),
            compute_signatures,
            f"doc_id bigint, text_sha256 string, {signature_schema}",
        )
        .groupBy("text_sha256", "shingles", "signature", "buckets")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )


def _find_candidate_groups(
    nodes: DataFrame, settings: JoinSettings, workspace: Workspace
) -> DataFrame:
    """Pair each ``node`` with the ``root`` (minimum node) of every group it is in after pruning.

    A group is a connected component of the unpruned pairs within one tile of a bucket. In a large
    bucket, the nodes that pass pruning against its minimum node form an extra group, its core.
    """
    min_matches = minhash.min_match_thresholds(settings)

    def passes_pruning(left: pa.Array, right: pa.Array) -> pa.Array:
        indices = np.arange(len(left))
        pair_signatures = minhash.Signatures(
            pa.concat_arrays([left, right]), min_matches
        )
        return pa.array(
            np.isin(indices, pair_signatures.prune(indices, indices + len(indices))[0])
        )

    def group_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tiles.rebatch_by_tile(batches):
            signatures = minhash.Signatures(batch["signature"], min_matches)
            union_find = tiles.UnionFind(batch["node"].to_numpy())
            for pairs in tiles.iter_pair_chunks(*tiles.comparison_ranges(batch)):
                union_find.unite(*signatures.prune(*union_find.apart(*pairs)))
            linked_rows = union_find.linked_rows()
            yield pa.record_batch(
                {
                    "node": batch["node"].take(linked_rows),
                    "root": union_find.roots(linked_rows),
                }
            )

    node_buckets = nodes.select("node", explode("buckets").alias("group"))
    signatures = nodes.select("node", "signature")
    bucket_sizes = node_buckets.groupBy("group").agg(
        count("*").alias("size"), F.min("node").alias("root")
    )
    shared_buckets = workspace.keep(bucket_sizes.where("size > 1"))
    is_large = col("size") > settings.block_rows
    small = (
        node_buckets.join(shared_buckets.where(~is_large), "group", "left_semi")
        .groupBy("node")
        .agg(collect_list("group").alias("groups"))
        .join(signatures, "node")
        .select(explode("groups").alias("group"), "node", "signature")
    )
    roots = workspace.keep(
        shared_buckets.where(is_large).join(signatures.toDF("root", "of_root"), "root")
    )
    in_core = arrow_udf(passes_pruning, "boolean")("signature", "of_root").alias(
        "in_core"
    )
    large = workspace.keep(
        node_buckets.join(roots, "group")
        .join(signatures, "node")
        .select(*small.columns, "root", in_core)
    )
    return (
        tiles.tiled(small, large, lit(1 / settings.block_rows), workspace)
        .mapInArrow(group_candidates, "node bigint, root bigint")
        .union(large.where("in_core").select("node", "root"))
        .distinct()
    )


def _assign_neighbourhoods(
    candidate_groups: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return each ``node`` with a sorted list of its ``neighbourhoods``, usually just one.

    An entire group is assigned to the neighbourhood of the minimum root of any of its nodes. This
    merges the overlapping groups of similar texts without collapsing long transitive chains.
    """
    min_roots = workspace.keep(
        candidate_groups.groupBy("node").agg(F.min("root").alias("home"))
    )
    targets = (
        candidate_groups.join(min_roots, "node")
        .groupBy("root")
        .agg(F.min("home").alias("target"))
    )
    return (
        candidate_groups.join(workspace.keep(targets), "root")
        .groupBy("node")
        .agg(sort_array(collect_set("target")).alias("neighbourhoods"))
    )


def _block_fraction(settings: JoinSettings) -> Column:
    return (col("shingles") + _ROW_OVERHEAD) / settings.block_shingles


def _split_neighbourhoods_by_size(
    docs: DataFrame, nodes: DataFrame, settings: JoinSettings, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes and texts of single-block neighbourhoods, and those of larger ones.

    Each row has its neighbourhood in ``group`` and the node's preceding ones in ``earlier``.
    """
    candidate_groups = workspace.keep(
        _find_candidate_groups(nodes, settings, workspace)
    )
    candidate_nodes = _assign_neighbourhoods(candidate_groups, workspace).join(
        nodes, "node"
    )
    candidate_nodes = workspace.keep(
        candidate_nodes.drop("buckets").withColumnRenamed("text_sha256", "digest")
    )
    members = workspace.keep(
        _select_texts(docs)
        .join(candidate_nodes, expr("doc_id <=> first_id AND text_sha256 <=> digest"))
        .dropDuplicates(["node"])
        .select("*", posexplode("neighbourhoods").alias("place", "group"))
        .withColumn("earlier", F.slice("neighbourhoods", 1, col("place")))
        .select(
            "group",
            "node",
            "doc_id",
            "copies",
            "shingles",
            "earlier",
            "signature",
            "text",
        )
    )
    group_sizes = members.groupBy("group").agg(
        F.sum(_block_fraction(settings)).alias("blocks")
    )
    large = workspace.keep(group_sizes.where("blocks > 1"))
    return members.join(large, "group", "left_anti"), members.join(
        large, "group", "left_semi"
    )


def _with_core_flag(
    members: DataFrame, settings: JoinSettings, workspace: Workspace
) -> DataFrame:
    """Add ``in_core``: whether a text is within half the maximum distance of its group's centroid.

    The centroid is the set of shingles found in a majority of sampled members. A node can only be
    in the core of its first neighbourhood, so no edge is counted twice.
    """
    shingle_size = settings.shingle_words

    def compute_centroids(samples: pa.Array) -> pa.Array:
        centroids = []
        for texts in samples:
            shingle_sets = [
                np.unique(hashes)
                for hashes in minhash.iter_shingle_sets(texts.values, shingle_size)
            ]
            shingles, doc_counts = np.unique(
                np.concatenate(shingle_sets), return_counts=True
            )
            centroids.append(shingles[2 * doc_counts > len(shingle_sets)].tobytes())
        return pa.array(centroids, pa.binary())

    def compute_similarity(texts: pa.Array, centroids: pa.Array) -> pa.Array:
        similarities = []
        for shingles, centroid_bytes in zip(
            minhash.iter_shingle_sets(texts, shingle_size), centroids
        ):
            unique_shingles = pd.unique(shingles)
            centroid = np.frombuffer(centroid_bytes.as_buffer(), np.uint64)
            union_size = len(pd.unique(np.concatenate([unique_shingles, centroid])))
            similarities.append(
                (len(unique_shingles) + len(centroid) - union_size) / union_size
            )
        return pa.array(similarities)

    centroids = (
        top_k_per_group(members, ["group"], [xxhash64("node")], _CENTROID_SAMPLE_SIZE)
        .groupBy("group")
        .agg(collect_list("text").alias("panel"))
        .select(
            "group", arrow_udf(compute_centroids, "binary")("panel").alias("centre")
        )
    )
    is_close = (
        arrow_udf(compute_similarity, "double")("text", "centre")
        > (1 + settings.threshold) / 2
    )
    in_core = (is_close & (size("earlier") == 0)).alias("in_core")
    return members.join(workspace.keep(centroids), "group").select(
        *members.columns, in_core
    )


def _verify_candidate_pairs(
    batch: pa.RecordBatch, settings: JoinSettings, min_matches: list[int]
) -> EdgeBatches:
    """Yield the row index pairs that meet the threshold, with their exact similarities.

    A pair that shares several neighbourhoods is emitted only in the first one.
    """
    signatures = minhash.Signatures(batch["signature"], min_matches)
    range_starts, range_lengths = tiles.comparison_ranges(batch)
    earlier_groups = Ragged.from_arrow(batch["earlier"])
    shingle_sets = minhash.iter_shingle_sets(batch["text"], settings.shingle_words)
    for start, stop in pairwise(tiles.tile_bounds(batch)):
        tile_sets = list(islice(shingle_sets, stop - start))
        overlaps = minhash.IntersectionCounter(
            Ragged.from_lengths(np.concatenate(tile_sets), list(map(len, tile_sets)))
        )
        tile_earlier = earlier_groups.between(start, stop)
        earlier_overlaps = (
            minhash.IntersectionCounter(tile_earlier)
            if len(tile_earlier.values) > 1
            else None
        )
        for left, right in tiles.iter_pair_chunks(
            range_starts[start:stop], range_lengths[start:stop]
        ):
            left, right = (
                indices - start for indices in signatures.prune(left + start, right)
            )
            if earlier_overlaps is not None:
                is_new_pair = earlier_overlaps.between(left, right) == 0
                left, right = left[is_new_pair], right[is_new_pair]
            similarity = overlaps.jaccard(left, right)
            is_match = similarity >= settings.threshold
            yield left[is_match] + start, right[is_match] + start, similarity[is_match]


def _count_tile_edges(tiled: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each linked ``node`` per tile, with its ``links`` count and component ``root``."""
    min_matches = minhash.min_match_thresholds(settings)

    def count_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tiles.rebatch_by_tile(batches):
            nodes = batch["node"].to_numpy()
            copies = batch["copies"].to_numpy()
            union_find = tiles.UnionFind(nodes)
            edge_counts = np.zeros(len(batch), np.int64)
            for left, right, _ in _verify_candidate_pairs(batch, settings, min_matches):
                union_find.unite(left, right)
                np.add.at(edge_counts, left, copies[right])
                np.add.at(edge_counts, right, copies[left])
            linked_rows = union_find.linked_rows()
            columns = [
                nodes[linked_rows],
                union_find.roots(linked_rows),
                edge_counts[linked_rows],
            ]
            yield pa.record_batch(columns, ["node", "root", "links"])

    return tiled.mapInArrow(count_edges, "node bigint, root bigint, links bigint")


def _count_core_edges(cores: DataFrame, workspace: Workspace) -> DataFrame:
    """Count edges as in ``_count_tile_edges``, treating each core as fully connected."""
    totals = cores.groupBy("group").agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    members = cores.join(workspace.keep(totals), "group")
    return members.selectExpr("node", "root", "rows - copies AS links")
