"""Tests for hard negative mining."""

from operator import mul

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.llm.support import create_df, with_conflicting_columns
from tests.support import to_multiset, collect_multiset
from trialweave.llm import hard_negatives, jobs
from trialweave.llm.hard_negatives import mine_hard_negatives
from trialweave.llm.shared_lists import (
    ScoreBands,
    VectorBlock,
    SharedLists,
    cluster_by_angle,
)
from trialweave.llm.vectors import InnerProducts

LABELLED_VECTORS_SCHEMA = "vec_id long, label long, vector array<long>"


def brute_force_hard_negatives(anchors: list[tuple], candidates: list[tuple]):
    def to_long_or_none(score: int) -> int | None:
        return score if -(2**63) <= score < 2**63 else None

    for anchor_id, anchor_label, anchor in anchors:
        scored = [
            (sum(map(mul, anchor, vector)), vec_id, label)
            for vec_id, label, vector in candidates
        ]
        scored = sorted(
            (row for row in scored if row[1] != anchor_id), key=lambda r: (-r[0], r[1])
        )
        negatives = [
            (score, vec_id) for score, vec_id, label in scored if label != anchor_label
        ]
        for positive_score, positive_id, _ in [
            row for row in scored if row[2] == anchor_label
        ][:5]:
            in_band = [
                (score, vec_id)
                for score, vec_id in negatives
                if 30 * positive_score <= 100 * score <= 90 * positive_score
            ]
            for rank, (score, negative_id) in enumerate(in_band[:10], 1):
                yield anchor_id, positive_id, rank, negative_id, to_long_or_none(
                    positive_score
                ), to_long_or_none(score)


def block(vectors: np.ndarray, first_id: int = 0) -> VectorBlock:
    return VectorBlock(
        first_id + np.arange(len(vectors)), np.zeros(len(vectors), int), vectors
    )


@pytest.mark.parametrize(
    ("spread", "candidate_block"), [(1, 40), (50, 40), (50, 999), (2**32, 99)]
)
def test_matches_brute_force_with_many_clusters_and_waves(
    spark, monkeypatch, spread, candidate_block
):
    monkeypatch.setattr(hard_negatives, "WAVE_GROWTH", 4)
    rng = np.random.default_rng(candidate_block)
    vectors = rng.integers(-spread, spread + 1, (600, 3))
    vectors[100:300] = vectors[0]
    vectors[300:330] = 0
    labels = np.maximum(rng.integers(-2, 4, len(vectors)), 0).tolist()
    candidates = list(zip(range(600), labels, vectors.tolist()))
    anchors = [
        *candidates[::10],
        (-1, 0, [1]),
        (-2, 1, []),
        (-3, 99, [1, 1, 1]),
        (-4, 2, [1] * 9),
    ]
    result_df = mine_hard_negatives(
        create_df(spark, anchors, LABELLED_VECTORS_SCHEMA),
        create_df(spark, candidates, LABELLED_VECTORS_SCHEMA),
        cluster_size=3,
        anchor_block=24,
        candidate_block=candidate_block,
    )
    assert collect_multiset(result_df) == to_multiset(
        brute_force_hard_negatives(anchors, candidates)
    )


def test_score_band_is_inclusive_and_empty_when_positive_scores_below_zero(spark):
    candidates = [(1, 0, [100]), (2, 0, [-10]), (3, 0, [0])]
    candidates += [(100 + score, 1, [score]) for score in (-5, 0, 29, 30, 90, 91)]
    input_dfs = create_df(spark, [(0, 0, [1])], LABELLED_VECTORS_SCHEMA), create_df(
        spark, candidates, LABELLED_VECTORS_SCHEMA
    )
    assert collect_multiset(mine_hard_negatives(*input_dfs)) == to_multiset(
        [(0, 1, 1, 190, 100, 90), (0, 1, 2, 130, 100, 30), (0, 3, 1, 100, 0, 0)]
    )


@given(
    arrays(
        np.int64, (12, 3), elements=st.integers(-3, 3) | st.integers(-(2**40), 2**40)
    )
)
def test_member_scores_never_exceed_cluster_upper_bound(vectors):
    for cluster_size in (1, 2, 4):
        shared_lists = SharedLists(
            block(vectors[:cluster_size]), np.zeros(cluster_size, int), block(vectors)
        )
        order, bounds = shared_lists.sorted_list(np.arange(cluster_size))
        assert (np.diff(bounds) <= 0).all()
        for member in vectors[:cluster_size]:
            scores = vectors[order].astype(object) @ member.astype(object)
            assert (scores <= np.linalg.norm(member.astype(float)) * bounds).all()


def test_early_termination_skips_most_candidates_for_clustered_anchors(monkeypatch):
    def spy_all_pairs(self, rows, columns):
        pair_counts.append(len(rows) * len(columns))
        return original_all_pairs(self, rows, columns)

    rng = np.random.default_rng(0)
    pair_counts = []
    original_all_pairs = InnerProducts.all_pairs
    centroids = rng.integers(-100, 101, (20, 32))
    vectors = centroids[np.arange(10_200) % 20] + rng.integers(-9, 10, (10_200, 32))
    anchors, candidates = vectors[:200], vectors[200:]
    shared_lists = SharedLists(
        block(anchors, -200), cluster_by_angle(anchors, 20), block(candidates)
    )
    bands = ScoreBands(
        np.arange(200), *(np.full(200, limit) for limit in (-(2**40), 2**40, 2**40))
    )
    monkeypatch.setattr(InnerProducts, "all_pairs", spy_all_pairs)
    band_indices, ids, _ = map(
        np.concatenate, zip(*shared_lists.best(bands, 1, same_label=True))
    )
    assert list(ids[np.argsort(band_indices)]) == list(
        (anchors @ candidates.T).argmax(axis=1)
    )
    assert sum(pair_counts) < 0.1 * len(anchors) * len(candidates)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1e30],
    ]
    rows = [
        (0, 1, [1.0, -0.001]),
        (1, 1, [0.5, 0.5]),
        (2, 2, [0.25]),
        (3, 2, [0.25, 0.0]),
    ] * 2
    rows += [(None, 2, [0.3]), (4, None, [0.3]), (600, None, [1.0])]
    rows += [(100 * i, 1, vector) for i, vector in enumerate(invalid_vectors, 1)]
    embeddings_df = create_df(
        spark, rows, "vec_id long, own_label int, embedding array<float>"
    )
    embeddings_df = with_conflicting_columns(embeddings_df).withColumn(
        "label", embeddings_df.own_label
    )
    assert collect_multiset(jobs.training_triples(embeddings_df)) == to_multiset(
        (0, 1, rank, rank + 1, 256 * 128 - 128, 256 * 64) for rank in (1, 2)
    )
    assert jobs.training_triples(embeddings_df.limit(0)).isEmpty()
