"""Traversal of graphs of any depth, implemented with iterative joins.

A graph is an edge table with the columns ``scope``, ``node`` and ``parent``. Each scope is an
independent graph. A node may have multiple parents, and edges may form cycles.

Each iteration is checkpointed to shared storage, replacing the previous checkpoint, so query plans
stay small and losing an executor does not restart the traversal. The number of iterations is
logarithmic in chain length, and no step cross-joins a high-degree node's parents with its children.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    least,
    lit,
    struct,
    try_add,
    when,
    xxhash64,
)

from trialweave.operators.columns import rename_columns
from trialweave.operators.joins import join_lookup
from trialweave.operators.reshape import union_tables
from trialweave.workspace import IterationCheckpointer, materialize

_NODE_KEYS = ["scope", "node"]
_PARENT_KEYS = ["scope", "parent"]

_PASSES_PER_RANKING = 4

# A node inherits all of a parent's edges when both have at most this out-degree.
_LOW_DEGREE_THRESHOLD = 4


def find_nearest_roots(edges: DataFrame) -> DataFrame:
    """Return each node's nearest ``root`` and distance in ``steps``; ties go to the smallest root.

    A root is a node that has an edge with a null parent. Both columns are null for nodes that
    cannot reach a root.
    """
    edges = materialize(edges.distinct())
    roots = edges.filter(col("parent").isNull()).select(
        *_NODE_KEYS,
        struct(lit(0).alias("steps"), col("node").alias("root")).alias("label"),
    )

    message = col("label").withField("steps", col("label.steps") + col("steps"))
    return (
        union_tables(
            _propagate_from_sources(edges, roots, message), edges.select(*_NODE_KEYS)
        )
        .groupBy(*_NODE_KEYS)
        .agg(F.min("label").alias("label"))
        .select(*_NODE_KEYS, "label.root", "label.steps")
    )


def find_forest_roots(edges: DataFrame) -> DataFrame:
    """Return each node's ``root`` and its distance in ``steps``, using pointer jumping.

    A cheaper alternative to :func:`find_nearest_roots` for a materialized graph known to be a
    forest: one edge per node, no dangling parent references and no cycles. Each iteration doubles
    the distance covered by unresolved nodes.
    """
    is_root = col("parent").isNull()
    state = edges.select(
        *_NODE_KEYS,
        coalesce("parent", "node").alias("parent"),
        when(is_root, 0).otherwise(1).alias("steps"),
        is_root.alias("done"),
    )
    resolved = []
    while not (unresolved := state.filter(~col("done"))).isEmpty():
        next_hops = union_tables(state, *resolved).toDF(
            *_PARENT_KEYS, "beyond", "further", "arrived"
        )
        resolved.append(state.filter("done"))
        total_steps = col("steps") + col("further")
        next_state = join_lookup(unresolved, next_hops, _PARENT_KEYS, "inner").select(
            *_NODE_KEYS, "beyond", total_steps, "arrived"
        )
        state = materialize(next_state.toDF(*state.columns))
    return union_tables(state, *resolved).select(
        *_NODE_KEYS, col("parent").alias("root"), "steps"
    )


def find_descendants(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``sources`` (``scope``, ``node``, ``origin``) and their descendants, once per origin.

    ``sources`` is read several times, so it should be materialized.
    """
    edges = materialize(edges.filter(col("parent").isNotNull()).distinct())
    reachable = _propagate_from_sources(
        edges, sources.withColumn("label", lit(0)), lit(0), ["origin"]
    )
    return reachable.drop("label").distinct()


def find_cyclic_components(edges: DataFrame) -> DataFrame:
    """Return the nodes on cycles, with one ``group`` value per strongly connected component.

    Nodes are ranked pseudorandomly and labeled with their minimum-rank ancestor and descendant. If
    the two are the same node, it identifies the component. An edge between nodes with different
    labels cannot be on a cycle and is dropped, and the search repeats on the remaining edges.
    """
    edges = materialize(edges.filter(col("parent").isNotNull()).distinct())
    self_loops = edges.filter(col("node") == col("parent"))
    components = [
        self_loops.select(*_NODE_KEYS, when(lit(False), col("node")).alias("group"))
    ]
    edges = _prune_acyclic_edges(edges.filter(col("node") != col("parent")))
    while not edges.isEmpty():
        min_labels = materialize(_min_ancestor_and_descendant(edges))
        same_label_edges = join_lookup(
            join_lookup(edges, min_labels, _NODE_KEYS, "inner"),
            _as_parents(min_labels),
            [*_PARENT_KEYS, "above", "below"],
            "left_semi",
        )
        on_cycle = col("above") == col("below")
        components.append(
            same_label_edges.filter(on_cycle).select(
                *_NODE_KEYS, col("above").alias("group")
            )
        )
        edges = _prune_acyclic_edges(
            same_label_edges.filter(~on_cycle).drop("above", "below")
        )
    return (
        union_tables(*components)
        .groupBy(*_NODE_KEYS)
        .agg(coalesce(F.min("group"), "node").alias("group"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label both endpoints of every edge with a ``group`` value identifying their component.

    Each iteration contracts every node into the minimum-rank node among itself and its neighbors.
    A new random ranking shrinks any graph by a constant factor; reusing it for a few iterations
    lets a hub that has just been merged absorb its remaining neighbors.
    """
    checkpointer = IterationCheckpointer()
    mappings = []
    edges = checkpointer.store(edges.distinct())
    for iteration in count():
        seed = iteration // _PASSES_PER_RANKING
        undirected_edges = union_tables(edges, _reverse_edges(edges))
        min_node = least(
            F.min(_random_rank("parent", seed)), _random_rank("node", seed)
        )["node"]
        node_mapping = materialize(
            undirected_edges.groupBy(*_NODE_KEYS).agg(min_node.alias("group"))
        )
        mappings.append(node_mapping)
        contracted = _relabel_nodes(
            _reverse_edges(_relabel_nodes(edges, node_mapping)), node_mapping
        )
        edges = checkpointer.store(
            contracted.filter(col("node") != col("parent"))
            .select(
                "scope",
                least("node", "parent").alias("node"),
                greatest("node", "parent").alias("parent"),
            )
            .distinct()
        )
        if edges.isEmpty():
            break
    components = mappings.pop()
    for prev_mapping in reversed(mappings):
        next_mapping = rename_columns(components, {"node": "group", "group": "later"})
        components = join_lookup(prev_mapping, next_mapping, ["scope", "group"]).select(
            *_NODE_KEYS, coalesce("later", "group").alias("group")
        )
    return materialize(components)


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return rename_columns(edges, {"node": "parent", "parent": "node"})


def _as_parents(nodes: DataFrame) -> DataFrame:
    return nodes.withColumnRenamed("node", "parent")


def _parent_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(*_PARENT_KEYS).distinct().toDF(*_NODE_KEYS)


def _random_rank(node_col: str, seed: int = 0) -> Column:
    """Return a hash-based sort key, so node order is uncorrelated with how ids were assigned."""
    return struct(
        xxhash64(lit(seed), node_col).alias("rank"), col(node_col).alias("node")
    )


def _relabel_nodes(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    joined = join_lookup(edges, node_mapping, _NODE_KEYS, "inner")
    return joined.select("scope", col("group").alias("node"), "parent")


def _with_degrees(edges: DataFrame) -> DataFrame:
    """Add the out-degree of each edge's ``node`` as a ``degree`` column."""
    return join_lookup(
        edges,
        edges.groupBy(*_NODE_KEYS).agg(F.count("*").alias("degree")),
        _NODE_KEYS,
        "inner",
    )


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    """Replace each edge with edges to its parent's parents, summing their ``steps``.

    Edges to nodes with no outgoing edges are dropped, so side branches stop blocking a chain. To
    limit fan-out, an edge to a multi-edge parent is left unchanged while the degree of either
    endpoint exceeds ``_LOW_DEGREE_THRESHOLD``.
    """
    degree = col("degree")
    next_hops = edges.filter(degree <= _LOW_DEGREE_THRESHOLD).select(
        *_NODE_KEYS, degree, "parent", "steps"
    )
    identity_hops = (
        edges.filter(degree > 1).select(*_NODE_KEYS, degree, "node", lit(0)).distinct()
    )
    candidates = next_hops.union(identity_hops).toDF(
        *_PARENT_KEYS, "its_degree", "beyond", "further"
    )
    can_shortcut = (col("its_degree") == 1) | (
        greatest("its_degree", degree) <= _LOW_DEGREE_THRESHOLD
    )
    return (
        join_lookup(
            edges,
            candidates,
            _PARENT_KEYS,
            "inner",
            also=can_shortcut == (col("further") > 0),
        )
        .filter(col("node") != col("beyond"))
        .groupBy(*_NODE_KEYS, col("beyond").alias("parent"))
        .agg(F.min(try_add("steps", "further")).alias("steps"))
        # The step count can only overflow on an edge that has traversed a cycle many times.
        .dropna(subset="steps")
    )


def _propagate_min_labels(
    edges: DataFrame,
    labels: DataFrame,
    message: Column,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Return each node's minimum ``label``, among its own and those propagated from any ancestor.

    ``message`` computes a candidate label from a parent's label and the edge's ``steps``. Labels
    propagate independently for each ``partition_by`` value. Each iteration updates nodes from their
    parents and then shortcuts past those parents. Once no label changes, the result has converged:
    more distant ancestors cannot improve it.
    """
    label_keys = [*_NODE_KEYS, *partition_by]
    checkpointer = IterationCheckpointer()
    is_edge = col("parent").isNotNull()
    edges = edges.filter(col("node") != col("parent")).withColumn("steps", lit(1))
    edges = checkpointer.store(_with_degrees(edges))
    while True:
        candidates = _candidate_labels(edges, labels, message, partition_by)
        grouped = union_tables(
            candidates, labels.withColumn("held", col("label"))
        ).groupBy(*label_keys)
        has_changed = ~F.min("label").eqNullSafe(F.min("held"))
        updated_labels = grouped.agg(
            F.min("label").alias("label"), has_changed.alias("new")
        )
        state = checkpointer.store(
            union_tables(updated_labels, _with_degrees(_shortcut_edges(edges)))
        )
        labels = state.filter(~is_edge).select(*label_keys, "label")
        edges = state.filter(is_edge).select(*edges.columns)
        if not all(state.agg(bool_or("new"), bool_or(is_edge)).first()):
            return labels


def _candidate_labels(
    edges: DataFrame, labels: DataFrame, message: Column, partition_by: Sequence[str]
) -> DataFrame:
    labeled_edges = join_lookup(edges, _as_parents(labels), _PARENT_KEYS, "inner")
    return labeled_edges.select(*_NODE_KEYS, *partition_by, message.alias("label"))


def _propagate_from_sources(
    edges: DataFrame,
    sources: DataFrame,
    message: Column,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Return candidate labels for ``sources`` and their descendants, including each node's minimum.

    Most nodes are leaves, which propagate nothing, so they are excluded from the iteration and
    labeled with a single final join.
    """
    edges = edges.filter(col("parent").isNotNull())
    parents = _parent_nodes(edges)
    internal_edges, internal_sources = (
        join_lookup(df, parents, _NODE_KEYS, "left_semi") for df in (edges, sources)
    )
    labels = _propagate_min_labels(
        internal_edges, internal_sources, message, partition_by
    )
    return union_tables(
        sources,
        _candidate_labels(
            edges.withColumn("steps", lit(1)), labels, message, partition_by
        ),
    )


def _prune_acyclic_edges(edges: DataFrame) -> DataFrame:
    """Drop trivially acyclic edges: those from leaf nodes and those leading to dead ends.

    Each step doubles the reach of the ``far`` pointer along single-parent chains (pointer jumping),
    so a chain of any length is removed before the loop exits.
    """

    def prune_once(df: DataFrame) -> DataFrame:
        next_hops = df.groupBy(*_NODE_KEYS).agg(when(F.count("*") == 1, F.min("far")))
        internal_edges = join_lookup(df, _parent_nodes(df), _NODE_KEYS, "left_semi")
        remaining = join_lookup(
            internal_edges,
            next_hops.toDF("scope", "far", "beyond"),
            ["scope", "far"],
            "inner",
        )
        return remaining.select(
            *_NODE_KEYS, "parent", coalesce("beyond", "far").alias("far")
        )

    edges = edges.withColumn("far", col("parent"))
    edge_count = None
    checkpointer = IterationCheckpointer()
    for iteration in count(1):
        # The first step removes most edges, so running two steps per checkpoint is cheap after that.
        edges = checkpointer.store(
            prune_once(edges) if iteration == 1 else prune_once(prune_once(edges))
        )
        prev_count, edge_count = edge_count, edges.count()
        if edge_count == prev_count or 4 * edge_count < 4**iteration:
            break
    return edges.drop("far")


def _min_ancestor_and_descendant(edges: DataFrame) -> DataFrame:
    """Return each node's minimum-rank ancestor (``above``) and descendant (``below``), self included."""

    def with_direction(df: DataFrame, down: bool) -> DataFrame:
        return df.withColumn("scope", struct("scope", lit(down).alias("down")))

    nodes = union_tables(edges, _reverse_edges(edges)).select(*_NODE_KEYS).distinct()
    nodes = nodes.withColumn("label", _random_rank("node"))
    bidirectional_edges = union_tables(
        with_direction(edges, True), with_direction(_reverse_edges(edges), False)
    )
    initial_labels = union_tables(
        with_direction(nodes, True), with_direction(nodes, False)
    )
    labels = _propagate_min_labels(
        bidirectional_edges, initial_labels, col("label")
    ).select("scope.*", "node", "label")
    return labels.groupBy(*_NODE_KEYS).agg(
        F.min(when(col("down"), col("label")))["node"].alias("above"),
        F.min(when(~col("down"), col("label")))["node"].alias("below"),
    )
