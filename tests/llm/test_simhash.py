"""Tests for SimHash near-duplicate detection."""

import re
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    create_documents_df,
    prose,
    read_rows,
    count_text_shuffles,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import to_multiset, collect_multiset, get_sample_tables_dir
from trialweave.llm import jobs
from trialweave.llm.gray_index import build_index, find_component_roots
from trialweave.llm.simhash import (
    drop_near_duplicates,
    gray_rank,
    link_fingerprints,
    near_duplicate_groups,
)


def reference_simhash(text: str | None) -> int:
    lowered = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(adjacency: np.ndarray) -> list[int]:
    """Label each node of an adjacency matrix with the smallest node index in its component."""
    adjacency = adjacency | adjacency.T | np.eye(len(adjacency), dtype=bool)
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        labels, new_labels := np.where(adjacency, labels, len(labels)).min(axis=1)
    ):
        labels = new_labels
    return labels.tolist()


def build_adjacency_matrix(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance


def generate_clustered_fingerprints(seed: int) -> np.ndarray:
    """Generate distinct fingerprints by flipping a few bits of earlier ones; a third cluster around the first."""
    rng = np.random.default_rng(seed)
    fingerprints = [2**63 + 12345]
    for i in range(1200):
        flip_mask = sum(
            1 << int(bit) for bit in rng.choice(64, rng.integers(1, 8), replace=False)
        )
        fingerprints.append(
            fingerprints[rng.integers(len(fingerprints)) if i % 3 else 0] ^ flip_mask
        )
    return np.unique(np.array(fingerprints, np.uint64))


def test_gray_rank_inverts_gray_code(spark):
    ranks = [0, 1, 2, 3, 4, 2**40, 2**63 - 1, 2**63, 2**64 - 2, 2**64 - 1]
    codes = (
        np.array([rank ^ rank >> 1 for rank in ranks], np.uint64)
        .view(np.int64)
        .tolist()
    )
    ordered = create_df(spark, zip(sorted(codes)), "code long").orderBy(
        gray_rank(col("code"))
    )
    assert [row.code for row in ordered.collect()] == codes


def test_index_stores_each_bit_once_per_root_to_leaf_path():
    fingerprints = generate_clustered_fingerprints(1)
    reconstructed = np.zeros_like(fingerprints)
    bit_counts = np.zeros(len(fingerprints), int)
    for level in build_index(fingerprints, np.zeros(len(fingerprints), int)):
        node = (
            np.searchsorted(
                level.first_leaf, np.arange(len(fingerprints)), side="right"
            )
            - 1
        )
        reconstructed |= (level.pattern & level.own_mask)[node]
        bit_counts += np.bitwise_count(level.own_mask)[node]
    assert (reconstructed == fingerprints).all() and (bit_counts == 64).all()


@pytest.mark.parametrize("distance", [0, 1, 4, 7])
def test_index_components_match_brute_force_within_each_cell(distance):
    fingerprints = generate_clustered_fingerprints(distance)
    cell_ids = np.searchsorted(
        [1, 2, 70, 700], np.arange(len(fingerprints)), side="right"
    )
    expected = reference_connected_components(
        build_adjacency_matrix(fingerprints, distance) & (cell_ids[:, None] == cell_ids)
    )
    assert find_component_roots(fingerprints, cell_ids, distance).tolist() == expected


def test_splitting_oversized_cells_preserves_components(spark, as_at_scale):
    fingerprints = generate_clustered_fingerprints(2)
    fingerprints_df = create_df(
        spark, zip(fingerprints.view(np.int64).tolist()), "fingerprint long"
    )
    edges = np.array(
        link_fingerprints(fingerprints_df, 4, cell_size=60).collect()
    ).view(np.uint64)
    adjacency = np.zeros((len(fingerprints), len(fingerprints)), bool)
    adjacency[tuple(np.searchsorted(fingerprints, edges).T)] = True
    assert reference_connected_components(adjacency) == reference_connected_components(
        build_adjacency_matrix(fingerprints, 4)
    )


def test_fingerprints_and_components_match_brute_force(spark, tmp_path):
    samples = [
        row["text"] for row in read_rows(get_sample_tables_dir("sf0.01"), "documents")
    ]
    incremental_texts = [prose(1, n_words) for n_words in range(400, 600, 4)]
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        *samples,
        *incremental_texts,
        "ha " * 70_000,
        prose(2, 140_000),
    ]
    fingerprints = [reference_simhash(text) for text in texts]
    components = reference_connected_components(
        build_adjacency_matrix(np.array(fingerprints, np.uint64), 4)
    )
    assert len(set(components)) < len(set(fingerprints)) < len(texts)

    result = jobs.near_duplicates(
        spark, write_corpus(tmp_path, documents=create_documents_df(spark, texts))
    )
    assert collect_multiset(result) == to_multiset(
        zip(range(len(texts)), map("{:016x}".format, fingerprints), components)
    )


def test_deduplication_shuffles_text_once(spark, as_at_scale):
    assert (
        count_text_shuffles(
            drop_near_duplicates(create_documents_df(spark, ["a", "a", "b"]))
        )
        == 1
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    unique_rows = [
        (1, prose(1), "a"),
        (1, prose(2), None),
        (None, prose(3), "a"),
        (4, None, "a"),
    ]
    duplicate_rows = [
        *unique_rows,
        (None, prose(1), "b"),
        (2, prose(2).upper(), "b"),
        (5, " ", "b"),
    ]
    documents = with_conflicting_columns(create_df(spark, unique_rows + duplicate_rows))
    assert collect_multiset(drop_near_duplicates(documents)) == collect_multiset(
        documents.limit(len(unique_rows))
    )
    groups = collect_multiset(
        near_duplicate_groups(documents), "doc_id", "component_id"
    )
    assert groups == to_multiset(
        [(1, 1), (1, 1), (None, None), (4, 4)] * 2 + [(None, 1), (2, 1), (5, 4)]
    )
    assert drop_near_duplicates(documents.limit(0)).isEmpty()
