"""Tests for Merkle manifests. All tampered texts are synthetic."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_multiset
from trialweave.llm import jobs
from trialweave.llm import manifest as manifests
from trialweave.llm.manifest import (
    Manifest,
    build_manifest,
    leaf_digest,
    proof_digest,
    verify_proofs,
)
from trialweave.llm.veb_layout import node_positions, tree_size

FIELDS = ["doc_id", "text", "source"]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def reference_leaf_digest(*fields: object) -> str:
    return digest(
        *("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)
    )


def reference_merkle_tree(
    leaves: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root and each leaf's proof: the left and right sibling hashes at every level."""
    nodes, proofs, leaves_per_node = leaves, [[] for _ in leaves], 1
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for leaf_index, proof in enumerate(proofs):
            group_index, offset = divmod(leaf_index // leaves_per_node, arity)
            proof.append(
                (
                    "".join(groups[group_index][:offset]),
                    "".join(groups[group_index][offset + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            digest(*group) for group in groups
        ], leaves_per_node * arity
    return nodes[0], proofs


def reference_manifest(entries: list[tuple], arity: int = 8):
    """Yield (key, leaf, subroot, root, proof) for each (key, partition, leaf) entry."""
    partitions = {}
    for key, partition, leaf in sorted(
        entries, key=lambda e: (e[0] is not None, e[0] or 0, e[2])
    ):
        partitions.setdefault(partition, []).append((key, leaf))
    partition_names = sorted(
        partitions, key=lambda name: (name is not None, (name or "").encode())
    )
    subtrees = [
        reference_merkle_tree([leaf for _, leaf in partitions[name]], arity)
        for name in partition_names
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    for name, (subroot, proofs), subroot_proof in zip(
        partition_names, subtrees, subroot_proofs
    ):
        for (key, leaf), proof in zip(partitions[name], proofs):
            yield key, leaf, subroot, root, proof + subroot_proof


def assert_proofs_match_reference(
    documents_df, rows: list[tuple], **tree_options: int
) -> None:
    manifest = build_manifest(
        documents_df, FIELDS, key="doc_id", partition="source", **tree_options
    )
    verified_df = verify_proofs(manifest.prove())
    entries = [(row[0], row[2], reference_leaf_digest(*row)) for row in rows]
    expected = [
        (
            *entry,
            proof,
            digest(*(siblings for step in proof for siblings in step)),
            True,
        )
        for *entry, proof in reference_manifest(entries, tree_options.get("arity", 8))
    ]
    actual_df = verified_df.select(
        "key", "leaf", "subroot", "root", "proof", proof_digest(), "verified"
    )
    assert collect_multiset(actual_df) == to_multiset(expected)


@pytest.mark.parametrize(("arity", "levels"), [(2, 1), (2, 4), (2, 7), (3, 5), (8, 5)])
def test_node_positions_follow_van_emde_boas_layout(arity, levels):
    def build_layout(depth: int, index: int, levels: int) -> list[tuple[int, int]]:
        if levels == 1:
            return [(depth, index)]
        top_levels = levels // 2
        bottom_roots = range(index * arity**top_levels, (index + 1) * arity**top_levels)
        bottom_nodes = (
            node
            for root in bottom_roots
            for node in build_layout(depth + top_levels, root, levels - top_levels)
        )
        return [*build_layout(depth, index, top_levels), *bottom_nodes]

    positions = [
        node_positions(arity, levels, depth, np.array(index))
        for depth, index in build_layout(0, 0, levels)
    ]
    assert positions == list(range(tree_size(arity, levels)))


@pytest.mark.parametrize(("arity", "block_height"), [(8, 1), (8, 4), (2, 3)])
def test_proofs_match_reference_for_edge_case_tree_sizes(
    spark, as_at_scale, arity, block_height
):
    partition_names = [None, "", "a", "B", "é", "\uffff", "🧬", "z", "zz"]
    sizes = [1, 2, 7, 8, 9, 63, 64, 65, 513]
    rows = [
        (7 - n, f"{n}", name)
        for name, size in zip(partition_names, sizes)
        for n in range(size)
    ]
    assert_proofs_match_reference(
        create_df(spark, rows), rows, arity=arity, block_height=block_height
    )


def test_persisted_manifest_verifies_selected_rows_and_detects_tampering(
    spark, tmp_path
):
    documents_df = create_documents_df(spark, map(str, range(5000)))
    location = f"{tmp_path}/manifest"
    built_manifest = build_manifest(
        documents_df, FIELDS, key="doc_id", partition="source", location=location
    )
    manifest = Manifest(spark, location)
    assert manifest.subroots().collect() == [("web", built_manifest.root)]
    assert manifest.entries().filter("key = position").count() == 5000

    received_df = create_df(
        spark, [(0, "0", "web"), (4096, "4096", "web"), (4999, "altered", "web")]
    )
    proofs_df = manifest.prove(received_df.select("doc_id"))
    result_df = verify_proofs(
        received_df.join(proofs_df, received_df.doc_id == proofs_df.key, "full"),
        leaf_digest(FIELDS),
    )
    assert collect_multiset(result_df, "key", "verified") == to_multiset(
        [(0, True), (4096, True), (4999, False)]
    )


def test_received_text_is_verified_only_on_exact_match(spark):
    text_pairs = [
        ("Same", "Same"),
        ("Case", "case"),
        (None, None),
        (None, ""),
        ("gone", None),
    ]
    rows = [(doc_id, None, "en", 4, *pair) for doc_id, pair in enumerate(text_pairs)]
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    result_df = jobs.verify_received_texts(
        create_df(spark, rows, f"{schema}, received_text string")
    )
    assert collect_multiset(result_df, "doc_id", "verified") == to_multiset(
        enumerate(a == b for a, b in text_pairs)
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(None, text, None) for text in EDGE_CASE_TEXTS] + [(1, "twin", "a")] * 20
    rows.append((1, prose(1, 500_000), "a"))
    documents_df = with_conflicting_columns(create_df(spark, rows)).withColumn(
        "leaf", lit(1)
    )
    assert_proofs_match_reference(documents_df, rows)
    assert_proofs_match_reference(create_df(spark, rows[:1]), rows[:1])
    empty_manifest = build_manifest(
        documents_df.limit(0), FIELDS, key="doc_id", partition="source"
    )
    assert (
        empty_manifest.root is None and verify_proofs(empty_manifest.prove()).isEmpty()
    )


def test_proving_selected_keys_joins_only_blocks_on_their_paths(spark, monkeypatch):
    rows = [
        (doc_id, f"text {doc_id}", "a" if doc_id % 3 else None) for doc_id in range(90)
    ]
    tree_options = {"arity": 2, "block_height": 2}
    manifest = build_manifest(
        create_df(spark, rows), FIELDS, key="doc_id", partition="source", **tree_options
    )
    original_prove = manifests._TreeLayout.prove
    block_counts = []

    def spy_prove(self, tiers, leaves, roots):
        block_counts.append(tiers[0].count())
        return original_prove(self, tiers, leaves, roots)

    monkeypatch.setattr(manifests._TreeLayout, "prove", spy_prove)
    proofs_df = manifest.prove(
        create_df(spark, [(0,), (89,), (89,), (None,), (999,)], "doc_id long")
    )
    all_entries = reference_manifest(
        [(row[0], row[2], reference_leaf_digest(*row)) for row in rows], arity=2
    )
    expected = [entry for entry in all_entries if entry[0] in (0, 89)]
    assert collect_multiset(
        proofs_df, "key", "leaf", "subroot", "root", "proof"
    ) == to_multiset(expected)
    assert block_counts == [1, 2, 2, 2]
