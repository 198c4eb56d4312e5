"""A hierarchical index over fingerprints in Gray code order, for Hamming distance search.

Based on Tang et al., "Efficient processing of Hamming-distance-based similarity-search queries over
MapReduce" (2015). Adjacent fingerprints in Gray order share many bits. Each node covers a contiguous
range of them and stores only the shared bits that no ancestor stores. A search accumulates the
distance as it descends and prunes a subtree as soon as the distance exceeds the threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_FANOUT = 4

# Maximum number of (fingerprint, node) pairs evaluated in one search step.
_PAIRS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class IndexLevel:
    """The nodes at one level of the index. The leaf level has one node per fingerprint."""

    first_leaf: np.ndarray
    pattern: np.ndarray
    own_mask: np.ndarray
    open_bits: np.ndarray
    first_child: np.ndarray


def build_index(fingerprints: np.ndarray, cell_ids: np.ndarray) -> list[IndexLevel]:
    """Build one tree per cell and return the levels from roots to leaves.

    Cells must be numbered from 0, and the input sorted by cell and then in Gray order.
    """
    index_in_cell = np.arange(len(cell_ids)) - np.searchsorted(cell_ids, cell_ids)
    first_leaves, span = [np.arange(len(cell_ids))], 1
    while span <= index_in_cell.max():
        span *= _FANOUT
        first_leaves.insert(0, np.flatnonzero(index_in_cell % span == 0))

    levels, ancestor_mask = [], np.uint64(0)
    for first_leaf, child_first_leaf in zip(
        first_leaves, [*first_leaves[1:], first_leaves[-1]]
    ):
        pattern = np.bitwise_and.reduceat(fingerprints, first_leaf)
        varying_mask = pattern ^ np.bitwise_or.reduceat(fingerprints, first_leaf)
        first_child = np.searchsorted(
            child_first_leaf, np.append(first_leaf, len(cell_ids))
        )
        own_mask = ~varying_mask & ~ancestor_mask
        levels.append(
            IndexLevel(
                first_leaf,
                pattern,
                own_mask,
                np.bitwise_count(varying_mask),
                first_child,
            )
        )
        ancestor_mask = np.repeat(~varying_mask, np.diff(first_child))
    return levels


def find_links(
    fingerprints: np.ndarray, cell_ids: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield edges from fingerprints to earlier ones in the same cell within ``max_distance``.

    Edges are returned as two arrays of indices. A node whose fingerprints are all within the
    threshold produces a single edge. They are also within the threshold of each other, so the
    connected components are the same as if every matching pair were emitted.
    """
    levels = build_index(fingerprints, cell_ids)
    stack = [(0, np.arange(len(cell_ids)), cell_ids, np.zeros(len(cell_ids), np.uint8))]
    while stack:
        depth, *pairs = stack.pop()
        if len(pairs[0]) > _PAIRS_PER_BATCH:
            stack.append((depth, *(column[_PAIRS_PER_BATCH:] for column in pairs)))
        query, node, distance = (column[:_PAIRS_PER_BATCH] for column in pairs)
        level = levels[depth]
        diff_bits = (fingerprints[query] ^ level.pattern[node]) & level.own_mask[node]
        distance = distance + np.bitwise_count(diff_bits)

        is_candidate = (distance <= max_distance) & (level.first_leaf[node] < query)
        all_match = is_candidate & (distance + level.open_bits[node] <= max_distance)
        if all_match.any():
            yield query[all_match], level.first_leaf[node[all_match]]
        if len(to_expand := np.flatnonzero(is_candidate & ~all_match)):
            start = level.first_child[node[to_expand]]
            end = level.first_child[node[to_expand] + 1]
            pair_idx, child_offset = np.nonzero(
                np.arange(_FANOUT) < (end - start)[:, None]
            )
            parent = to_expand[pair_idx]
            stack.append(
                (
                    depth + 1,
                    query[parent],
                    start[pair_idx] + child_offset,
                    distance[parent],
                )
            )


def find_component_roots(
    fingerprints: np.ndarray, cell_ids: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the lowest index in each fingerprint's connected component within its cell."""
    roots = np.arange(len(cell_ids))
    for src, dst in find_links(fingerprints, cell_ids, max_distance):
        while (needs_union := roots[src] != roots[dst]).any():
            src = roots[src[needs_union]]
            dst = roots[dst[needs_union]]
            np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(roots, grandparents := roots[roots]):
                roots = grandparents
    return roots
