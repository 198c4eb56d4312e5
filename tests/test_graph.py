"""Tests that compare the graph traversals with a reference breadth-first search."""

import random
from collections import defaultdict

import pytest

from tests.support import to_multiset, collect_multiset
from trialweave import folders, workspace
from trialweave.operators import graph

CHAIN_LENGTH = 300


def tangle():
    """Build sparse random graphs with roots, multi-parent nodes, unknown parents and cycles."""
    rng = random.Random(3)
    nodes = [f"n{i}" for i in range(30)]
    return [
        (scope, rng.choice(nodes), rng.choice([*nodes, "unknown", None, None]))
        for scope, num_edges in (("a", 25), ("b", 38), ("c", 60))
        for _ in range(num_edges)
    ]


def long_chain():
    """Build a long rooted chain and a long cycle with a leaf attached to every node."""
    chain = [
        ("chain", f"n{i}", f"n{i - 1}" if i else None) for i in range(CHAIN_LENGTH)
    ]
    cycle = [
        ("ring", f"n{i}", f"n{(i + 1) % CHAIN_LENGTH}") for i in range(CHAIN_LENGTH)
    ]
    return chain + cycle + [("ring", f"leaf{i}", f"n{i}") for i in range(CHAIN_LENGTH)]


@pytest.fixture(params=[tangle, long_chain])
def links(request):
    return request.param()


@pytest.fixture(autouse=True)
def stored_steps(monkeypatch):
    """Record checkpoint paths, failing if a long chain is traversed one edge per iteration."""
    checkpoint_paths = []
    original_store = workspace.store

    def recording_store(df, location):
        checkpoint_paths.append(location)
        assert len(checkpoint_paths) < CHAIN_LENGTH / 5
        return original_store(df, location)

    monkeypatch.setattr(workspace, "store", recording_store)
    return checkpoint_paths


def create_graph_df(spark, rows, last_column="parent"):
    return spark.createDataFrame(
        rows, f"scope string, node string, {last_column} string"
    )


def reference_ancestor_distances(edges):
    """Return each node's shortest distance to every node reachable through one or more edges."""
    parents = defaultdict(set)
    for scope, node, parent in edges:
        parents[scope, node] |= {parent} - {None}
    distances_by_node = {}
    for scope, node in list(parents):
        distances, frontier, depth = {}, parents[scope, node], 1
        while frontier:
            distances |= dict.fromkeys(frontier, depth)
            frontier = set().union(
                *(parents[scope, ancestor] for ancestor in frontier)
            ) - set(distances)
            depth += 1
        distances_by_node[scope, node] = distances
    return distances_by_node


def to_component_sets(components_df):
    components = defaultdict(list)
    for scope, node, component_id in components_df.collect():
        components[scope, component_id].append(node)
    return {(scope, *sorted(nodes)) for (scope, _), nodes in components.items()}


def test_nearest_roots(spark, links):
    roots = {(scope, node) for scope, node, parent in links if parent is None}
    expected = []
    for (scope, node), ancestors in reference_ancestor_distances(links).items():
        candidates = [
            (depth, ancestor)
            for ancestor, depth in (ancestors | {node: 0}).items()
            if (scope, ancestor) in roots
        ]
        expected.append((scope, node, *reversed(min(candidates, default=(None, None)))))
    assert collect_multiset(
        graph.find_nearest_roots(create_graph_df(spark, links))
    ) == to_multiset(expected)


def test_descendants(spark, links):
    scopes = {scope for scope, _, _ in links}
    seeds = [
        (scope, *seed)
        for scope in scopes
        for seed in (("n1", "x"), ("n2", "x"), ("n2", "y"))
    ]
    descendants = {
        (scope, node, origin)
        for (scope, node), ancestors in reference_ancestor_distances(links).items()
        for seed_scope, seed, origin in seeds
        if seed_scope == scope and seed in ancestors
    }
    result_df = graph.find_descendants(
        create_graph_df(spark, links), create_graph_df(spark, seeds, "origin")
    )
    assert collect_multiset(result_df) == to_multiset(descendants | set(seeds))


def test_cyclic_components(spark, links):
    distances = reference_ancestor_distances(links)
    expected = {
        (
            scope,
            *sorted(
                ancestor
                for ancestor in ancestors
                if node in distances.get((scope, ancestor), ())
            ),
        )
        for (scope, node), ancestors in distances.items()
        if node in ancestors
    }
    assert expected
    assert (
        to_component_sets(graph.find_cyclic_components(create_graph_df(spark, links)))
        == expected
    )


def test_connected_components(spark, links):
    links = [edge for edge in links if edge[2] is not None]
    distances = reference_ancestor_distances(
        links + [(scope, parent, node) for scope, node, parent in links]
    )
    expected = {
        (scope, *sorted(reachable)) for (scope, _), reachable in distances.items()
    }
    assert (
        to_component_sets(graph.connected_components(create_graph_df(spark, links)))
        == expected
    )


def test_unknown_second_parents_do_not_slow_long_chain_traversal(spark):
    chain = long_chain()[:CHAIN_LENGTH]
    edges = chain + [(scope, node, "absent") for scope, node, _ in chain]
    expected = [("chain", f"n{i}", "n0", i) for i in range(CHAIN_LENGTH)]
    assert collect_multiset(
        graph.find_nearest_roots(create_graph_df(spark, edges))
    ) == to_multiset(expected)


def make_multi_parent_chains(depth):
    """Build a ladder graph and a chain with a dead-end second parent on every non-root node.

    Each dead-end parent sorts before the parent that leads to the root.
    """
    edges = [("pooled", "n0", None), ("ladder", "l0", None), ("ladder", "r0", None)]
    for i in range(1, depth + 1):
        branch = [f"n{i}", f"a{i}", f"b{i}", f"c{i}", "absent"]
        edges.append(("pooled", f"n{i}", f"n{i - 1}"))
        edges += [("pooled", *edge) for edge in zip(branch, branch[1:])]
        edges += [
            ("ladder", f"{side}{i}", f"{parent_side}{i - 1}")
            for side in "lr"
            for parent_side in "lr"
        ]
    return edges


def test_multi_parent_chains_take_logarithmic_iterations_and_clean_up_checkpoints(
    spark, stored_steps
):
    checkpoint_counts = []
    for depth in (16, 256):
        stored_steps.clear()
        test_nearest_roots(spark, make_multi_parent_chains(depth))
        checkpoint_counts.append(len(stored_steps))
    assert checkpoint_counts[1] - checkpoint_counts[0] <= 4
    assert sum(folders.exists(spark, path) for path in stored_steps) == 2


def test_multi_parent_chain_has_no_cycles(spark):
    edges = [edge for edge in make_multi_parent_chains(256) if edge[0] == "pooled"]
    assert graph.find_cyclic_components(create_graph_df(spark, edges)).isEmpty()


def test_forest_roots(spark):
    chain = long_chain()[:CHAIN_LENGTH]
    expected = [("chain", f"n{i}", "n0", i) for i in range(CHAIN_LENGTH)]
    assert collect_multiset(
        graph.find_forest_roots(create_graph_df(spark, chain))
    ) == to_multiset(expected)
