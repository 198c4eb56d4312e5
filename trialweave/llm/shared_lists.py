"""Exact inner product search in which a cluster of anchors shares one sorted list of candidates.

The method is MAXIMUS, from Abuzaid, Sethi, Bailis and Zaharia, "To index or not to index" (2019).
If every member of a cluster is within an angle s of its centroid, a candidate c at angle t scores
at most ``|anchor| * |c| * cos(max(t - s, 0))`` with any of them. Sorting the candidates by that
upper bound lets each member stop scanning once no remaining candidate can qualify.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from trialweave.llm.vectors import InnerProducts, norms

_KMEANS_ITERATIONS = 5

# A scan starts with this many candidates per batch, then grows the batch up to the score limit.
_INITIAL_STRIDE = 64
_SCORES_PER_STRIDE = 2**19

# Added to a cluster's spread and to a cosine, so that rounding errors never make a bound too low.
_ANGLE_TOLERANCE = 1e-5
_COSINE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class VectorBlock:
    """Labelled vectors sorted by id."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


@dataclass(frozen=True)
class ScoreBands:
    """Score ranges to search for top candidates, each for the anchor at row index ``anchor``.

    A candidate must score between ``low`` and ``high``, inclusive. If it ties with ``low``, its id
    must not exceed ``holder``. The scan updates ``low`` and ``holder`` in place once a band is full.
    """

    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    holder: np.ndarray


def directions(vectors: np.ndarray) -> np.ndarray:
    """Normalise vectors to unit length, leaving zero vectors unchanged."""
    lengths = norms(vectors)
    return vectors / np.where(lengths, lengths, 1)[:, None]


def cluster_by_angle(vectors: np.ndarray, n_clusters: int) -> np.ndarray:
    """Assign each vector to a cluster using spherical k-means with farthest-first seeding."""
    unit_vectors = directions(vectors)
    max_similarity = np.where(unit_vectors.any(axis=1), -1.0, 1.0)
    seeds = []
    for _ in range(n_clusters):
        seeds.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, unit_vectors @ unit_vectors[seeds[-1]]
        )
    centroids = unit_vectors[seeds]
    for _ in range(_KMEANS_ITERATIONS):
        clusters = (unit_vectors @ centroids.T).argmax(axis=1)
        centroids = directions(
            (clusters == np.arange(n_clusters)[:, None]) @ unit_vectors
        )
    return clusters


class SharedLists:
    """Top-k search of a block of candidates for a block of clustered anchors."""

    def __init__(
        self, anchors: VectorBlock, clusters: np.ndarray, candidates: VectorBlock
    ):
        self.anchors = anchors
        self.clusters = clusters
        self.candidates = candidates
        self.products = InnerProducts(anchors.vectors, candidates.vectors)
        matrices = [
            block.vectors[:, : self.products.width] for block in (anchors, candidates)
        ]
        self._anchor_norms, self._norms = map(norms, matrices)
        self._anchor_units, self._units = map(directions, matrices)

    def best(
        self, bands: ScoreBands, k: int, same_label: bool
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each band's top ``k`` as (band indices, candidate ids, scores), cluster by cluster.

        Candidates must have the anchor's label if ``same_label`` is true, and a different label
        otherwise. An anchor never matches its own id.
        """
        clusters = self.clusters[bands.anchor]
        for cluster in np.unique(clusters):
            yield self._walk(bands, np.flatnonzero(clusters == cluster), k, same_label)

    def sorted_list(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate indices by descending upper bound, and the bounds for a unit anchor."""
        unit_vectors = self._anchor_units[members[self._anchor_norms[members] > 0]]
        centroid = directions(unit_vectors.sum(axis=0, keepdims=True))[0]
        spread = (
            _angles_to_centroid(unit_vectors, centroid).max(initial=0)
            + _ANGLE_TOLERANCE
        )
        min_angles = np.maximum(_angles_to_centroid(self._units, centroid) - spread, 0)
        bounds = self._norms * (np.cos(min_angles) + _COSINE_TOLERANCE)
        order = np.argsort(-bounds, kind="stable")
        return order, bounds[order]

    def _walk(
        self, bands: ScoreBands, active_bands: np.ndarray, k: int, same_label: bool
    ) -> tuple[np.ndarray, ...]:
        members = np.unique(bands.anchor[active_bands])
        order, bounds = self.sorted_list(members)
        if same_label:
            has_member_label = np.isin(
                self.candidates.labels[order], self.anchors.labels[members]
            )
            order = order[has_member_label]
            bounds = bounds[has_member_label]

        top_k = (active_bands[:0], bands.holder[:0], bands.low[:0])
        start = 0
        while start < len(order):
            upper_bounds = (
                self._anchor_norms[bands.anchor[active_bands]] * bounds[start]
            )
            active_bands = active_bands[bands.low[active_bands] <= upper_bounds]
            if not len(active_bands):
                break
            stride = max(
                min(start, _SCORES_PER_STRIDE // len(active_bands)), _INITIAL_STRIDE
            )
            matches = self._within_bands(
                bands, active_bands, order[start : start + stride], same_label
            )
            top_k = _keep_top_k(bands, k, *map(np.concatenate, zip(top_k, matches)))
            start += stride
        return top_k

    def _within_bands(
        self,
        bands: ScoreBands,
        active_bands: np.ndarray,
        candidate_idx: np.ndarray,
        same_label: bool,
    ) -> tuple[np.ndarray, ...]:
        """Score a batch of candidates once per anchor and return the matches in each band."""
        members, member_idx = np.unique(bands.anchor[active_bands], return_inverse=True)
        ids = self.candidates.ids[candidate_idx]
        labels = self.candidates.labels[candidate_idx]
        is_eligible = (self.anchors.labels[members, None] == labels) == same_label
        is_eligible &= self.anchors.ids[members, None] != ids
        scores = self.products.all_pairs(members, candidate_idx)
        scores = np.where(is_eligible, scores, self.products.below_all)[member_idx]
        in_band = (scores >= bands.low[active_bands, None]) & (
            scores <= bands.high[active_bands, None]
        )
        row_idx, col_idx = np.nonzero(in_band)
        band_idx = active_bands[row_idx]
        ids = ids[col_idx]
        scores = scores[row_idx, col_idx]
        keep = (scores > bands.low[band_idx]) | (ids <= bands.holder[band_idx])
        return band_idx[keep], ids[keep], scores[keep]


def _angles_to_centroid(unit_vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    return np.arccos((unit_vectors @ centroid).clip(-1, 1))


def _keep_top_k(
    bands: ScoreBands, k: int, band_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each band's top ``k`` entries and raise a full band's lower bound to its k-th."""
    order = np.lexsort((ids, -scores, band_idx))
    rank = np.arange(len(order)) - np.searchsorted(band_idx[order], band_idx[order])
    top_idx = order[rank < k]
    kth_idx = order[rank == k - 1]
    bands.low[band_idx[kth_idx]], bands.holder[band_idx[kth_idx]] = (
        scores[kth_idx],
        ids[kth_idx],
    )
    return band_idx[top_idx], ids[top_idx], scores[top_idx]
