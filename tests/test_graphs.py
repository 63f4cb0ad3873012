"""Test graph operators and k-means against brute-force results, above and below their size thresholds."""

import random
from itertools import product

import numpy as np
import pytest

from kerbflow.operators.components import with_component
from kerbflow.operators.kmeans import fit_centres, with_nearest_centre
from kerbflow.operators.pagerank import pagerank
from kerbflow.operators.paths import shortest_paths
from tests.brute_force import find_connected_components, group_nodes_by_label
from tests.comparing import assert_same_rows, collect_rows
from tests.records import make_df

# A cycle with a shortcut, a dangling node, a node with no incoming edges, and a disconnected component.
EDGES = [
    *(("a", "b", 1), ("b", "c", 2), ("c", "d", 1), ("d", "a", 5), ("a", "d", 9)),
    *(("c", "dead end", 3), ("", "a", 4), ("x", "y", 1), ("y", "x", 2)),
]
NODES = sorted({node for edge in EDGES for node in edge[:2]})


@pytest.mark.parametrize("max_task_edges", [0, 100, 10_000])
def test_connected_components_of_chain_star_and_random_graphs(spark, max_task_edges):
    rng = random.Random(1)
    edges = [(f"chain-{i}", f"chain-{i + 1}") for i in range(300)]
    edges += [(f"spoke-{i}", "") for i in range(100)]
    edges += [(str(rng.randrange(150)), str(rng.randrange(150))) for _ in range(90)]
    edges += [("loop", "loop"), *edges[:5], *(edge[::-1] for edge in edges[:5])]
    nodes = {"alone", *(node for edge in edges for node in edge)}

    components_df = with_component(
        make_df(spark, "node string", zip(nodes)),
        make_df(spark, "source string, target string", edges),
        max_task_edges=max_task_edges,
    )
    assert group_nodes_by_label(
        collect_rows(components_df)
    ) == find_connected_components(nodes, edges)


@pytest.mark.parametrize("max_task_edges", [0, 100])
def test_pagerank_matches_power_iteration(spark, max_task_edges):
    weights = np.zeros((len(NODES), len(NODES)))
    for source, target, weight in EDGES:
        weights[NODES.index(source), NODES.index(target)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(len(NODES), 1 / len(NODES))
    for _ in range(6):
        scores = 0.15 / len(NODES) + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    edges_df = make_df(spark, "source string, target string, weight bigint", EDGES)
    assert_same_rows(
        pagerank(edges_df, iterations=6, max_task_edges=max_task_edges),
        zip(NODES, scores.tolist()),
    )


@pytest.mark.parametrize("max_broadcast_edges", [0, 100])
def test_shortest_paths_match_floyd_warshall(spark, max_broadcast_edges):
    costs = {(source, target): float(cost) for source, target, cost in EDGES}
    for via, source, target in product(NODES, repeat=3):
        if (source, via) in costs and (via, target) in costs:
            costs[source, target] = min(
                costs.get((source, target), np.inf),
                costs[source, via] + costs[via, target],
            )

    edges_df = make_df(spark, "source string, target string, cost double", EDGES)
    expected = [
        (source, target, cost)
        for (source, target), cost in costs.items()
        if source != target
    ]
    assert_same_rows(shortest_paths(edges_df, max_broadcast_edges), expected)


def test_kmeans_assigns_ties_to_first_centre_and_preserves_empty_cluster_centre(spark):
    points_df = make_df(spark, "x double", zip([0.0, 1.0, 2.0, 10.0, 12.0]))
    tied_df = with_nearest_centre(points_df, ["x"], [(0.0,), (2.0,)]).filter("x = 1")
    assert collect_rows(tied_df.select("centre_no", "distance")) == [(0, 1.0)]
    assert fit_centres(points_df, ["x"], [(0.0,), (2.0,), (99.0,)], iterations=10) == [
        (1.0,),
        (11.0,),
        (99.0,),
    ]
