"""Test graph queries against Python references on sample data, edge-case data and difficult topologies."""

import itertools
import random
from collections import Counter, defaultdict
from unittest import mock

import pytest

from hitledger.graphs import grouping, paths, rank
from hitledger.plans import reliability
from hitledger.settings import MIN_SLICE_ROWS_SETTING, overridden
from tests.compare import assert_same_rows, to_rows, run_sql


@pytest.fixture(params=["sf0.01", "awkward"])
def data_dir(request, spark, data_dirs):
    """Yield a dataset path. For edge-case data, force every high-traffic page to be split as a hub."""
    with overridden(
        spark, {MIN_SLICE_ROWS_SETTING: "3"} if request.param == "awkward" else {}
    ):
        yield data_dirs[request.param]


def make_edges_df(spark, edges):
    return spark.createDataFrame(edges, "src string, dst string, weight bigint")


def group_nodes_by_label(node_labels):
    nodes_by_label = defaultdict(set)
    for node, label in node_labels:
        nodes_by_label[label].add(node)
    return set(map(frozenset, nodes_by_label.values()))


def reference_connected_components(edges):
    component_by_node = {node: frozenset([node]) for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def reference_page_rank(edges, iterations=20):
    pages = {page for edge in edges for page in edge[:2]}
    out_weights = Counter()
    for src, _, weight in edges:
        out_weights[src] += weight
    scores = dict.fromkeys(pages, 1 / len(pages))
    for _ in range(iterations):
        dangling_mass = sum(
            score for page, score in scores.items() if not out_weights[page]
        )
        next_scores = dict.fromkeys(pages, (0.15 + 0.85 * dangling_mass) / len(pages))
        for src, dst, weight in edges:
            next_scores[dst] += 0.85 * scores[src] * weight / out_weights[src]
        scores = next_scores
    return scores


def modularity(edges, get_community):
    total_weight = sum(weight for *_, weight in edges)
    degrees = Counter()
    for src, dst, weight in edges:
        degrees[get_community(src)] += weight
        degrees[get_community(dst)] += weight
    internal_weight = sum(
        weight for src, dst, weight in edges if get_community(src) == get_community(dst)
    )
    return internal_weight / total_weight - sum(
        (degree / 2 / total_weight) ** 2 for degree in degrees.values()
    )


def test_page_rank_runs_requested_number_of_iterations(spark):
    edges = [("a", "b", 3), ("a", "dead end", 1), ("b", "a", 1), ("unlinked", "a", 2)]
    scores = dict(to_rows(rank.page_rank(make_edges_df(spark, edges), iterations=2)))
    assert scores == pytest.approx(reference_page_rank(edges, 2), rel=1e-12, abs=0)


def test_shortest_paths_traverses_entire_chain(spark):
    chain = [(str(n), str(n + 1), 1) for n in range(13)]
    paths_df = paths.shortest_paths(
        make_edges_df(spark, [*chain, ("before", "0", 1)]), "0"
    )
    expected = [("0", 0, None), *((str(n), n, str(n - 1)) for n in range(1, 14))]
    assert_same_rows(to_rows(paths_df), expected)


def test_communities_match_cliques_in_ring_of_cliques(spark):
    cliques = [[f"{clique}{n}" for n in range(5)] for clique in "abcdef"]
    edges = [
        (src, dst, 2)
        for clique in cliques
        for src, dst in itertools.combinations(clique, 2)
    ]
    edges += [(cliques[n - 1][0], cliques[n][1], 1) for n in range(6)]
    communities = group_nodes_by_label(
        to_rows(grouping.communities(make_edges_df(spark, edges)))
    )
    assert communities == set(map(frozenset, cliques))


def test_sequential_page_chain_does_not_collapse_into_one_community(spark):
    edges = [(f"/{n:03d}", f"/{n + 1:03d}", 1) for n in range(150)]
    community_by_node = dict(to_rows(grouping.communities(make_edges_df(spark, edges))))
    assert modularity(edges, community_by_node.get) > 0.75


def test_connected_components_handles_long_chains(spark):
    ascending = [f"a{n:03d}" for n in range(200)]
    shuffled = random.Random(1).sample([f"b{n}" for n in range(60)], 60)
    edges = [
        (src, dst, 1)
        for chain in (ascending, shuffled)
        for src, dst in itertools.pairwise(chain)
    ]
    components = group_nodes_by_label(
        to_rows(grouping.connected_components(make_edges_df(spark, edges)))
    )
    assert components == {frozenset(ascending), frozenset(shuffled)}


def test_probing_host_groups(spark, data_dir):
    scanners_sql = """
        SELECT host, list(DISTINCT endpoint) FILTER (status = 404) AS missing FROM request_history
        WHERE host <> '' AND endpoint <> ''
        GROUP BY host HAVING len(missing) >= 5 AND count_if(status = 404) * 2 >= count(*)
    """
    probes_by_host = {
        host: set(endpoints)
        for host, endpoints in to_rows(run_sql(scanners_sql, data_dir))
    }
    edges = [
        (a, b)
        for a in probes_by_host
        for b in probes_by_host
        if probes_by_host[a] & probes_by_host[b]
    ]
    expected = [
        (
            host,
            min(component),
            len(component),
            len(set().union(*map(probes_by_host.get, component))),
        )
        for component in reference_connected_components(edges)
        for host in component
    ]
    assert expected
    assert_same_rows(
        to_rows(reliability.probing_host_groups(spark, data_dir)), expected
    )


@pytest.mark.parametrize(
    "job",
    [
        grouping.connected_components,
        grouping.communities,
        lambda edges_df: rank.page_rank(edges_df, iterations=8),
        lambda edges_df: paths.shortest_paths(edges_df, "0"),
    ],
    ids=["components", "communities", "rank", "paths"],
)
def test_iterative_job_keeps_only_final_result_in_scratch_folder(spark, tmp_path, job):
    with mock.patch(
        "hitledger.sources.scratch._shared_folder", return_value=str(tmp_path)
    ):
        result_df = job(
            make_edges_df(spark, [(str(node), str(node + 1), 1) for node in range(3)])
        )
    assert result_df.count() == 4
    assert len(list(tmp_path.iterdir())) == 1
