"""A Merkle subtree stored in a single array in van Emde Boas layout.

The tree is split at half its height. The top half is stored first, followed by each bottom subtree,
all laid out recursively in the same way. The layout is cache-oblivious: a leaf-to-root path touches
few memory pages for any page size. A node's position is computed from its depth and index alone.
"""

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa

DIGEST_BYTES = 32
_DIGEST_HEX_LENGTH = 2 * DIGEST_BYTES

# One level of a Merkle proof: the concatenated hex digests of a node's left and right siblings.
STEP_TYPE = pa.struct({"before": pa.string(), "after": pa.string()})


def tree_size(arity: int, levels: int) -> int:
    """Return the number of nodes in a perfect tree."""
    return (arity**levels - 1) // (arity - 1)


def node_positions(
    arity: int, levels: int, depth: int, index: np.ndarray
) -> np.ndarray:
    """Map each left-to-right node ``index`` at ``depth`` of a perfect tree to its array offset."""
    if levels == 1:
        return np.zeros_like(index)
    top_levels = levels // 2
    if depth < top_levels:
        return node_positions(arity, top_levels, depth, index)
    subtree, local_index = np.divmod(index, arity ** (depth - top_levels))
    start = tree_size(arity, top_levels) + subtree * tree_size(
        arity, levels - top_levels
    )
    return start + node_positions(
        arity, levels - top_levels, depth - top_levels, local_index
    )


@dataclass(frozen=True)
class Subtree:
    """A tree with ``height`` levels above ``width`` leaves. Unused ``nodes`` are zero-filled."""

    arity: int
    height: int
    width: int
    nodes: np.ndarray

    @classmethod
    def build(cls, arity: int, height: int, leaves: bytes) -> "Subtree":
        """Build the tree bottom-up from ``leaves``, the concatenated leaf digests."""
        nodes = np.zeros((tree_size(arity, height + 1), DIGEST_BYTES), np.uint8)
        tree = cls(arity, height, len(leaves) // DIGEST_BYTES, nodes)
        nodes[tree._level(0)] = to_digest_matrix(leaves)
        for level in range(height):
            level_hex, stride = (
                nodes[tree._level(level)].tobytes().hex().encode(),
                arity * _DIGEST_HEX_LENGTH,
            )
            parents = (
                sha256(level_hex[start : start + stride]).digest()
                for start in range(0, len(level_hex), stride)
            )
            nodes[tree._level(level + 1)] = to_digest_matrix(b"".join(parents))
        return tree

    @property
    def root(self) -> bytes:
        return self.nodes[0].tobytes()

    def proofs(self, leaf_indices: np.ndarray, upper_steps: pa.Array) -> pa.ListArray:
        """Return each leaf's proof: the steps to this subtree's root, then ``upper_steps``."""
        steps = []
        step_indices = np.empty(
            (len(leaf_indices), self.height + len(upper_steps)), np.int64
        )
        for level in range(self.height):
            ancestors, inverse = np.unique(
                leaf_indices // self.arity**level, return_inverse=True
            )
            step_indices[:, level] = len(steps) + inverse
            steps += self._siblings(level, ancestors)
        step_indices[:, self.height :] = len(steps) + np.arange(len(upper_steps))
        steps = pa.concat_arrays(
            [pa.array(steps, STEP_TYPE), upper_steps.cast(STEP_TYPE)]
        )
        offsets = np.arange(len(leaf_indices) + 1) * step_indices.shape[1]
        return pa.ListArray.from_arrays(offsets, steps.take(step_indices.ravel()))

    def _siblings(self, level: int, index: np.ndarray) -> list[tuple[str, str]]:
        offsets = index % self.arity
        group_starts = index - offsets
        sibling_groups = self.nodes[
            self._address(level, group_starts[:, None] + np.arange(self.arity))
        ]
        lengths = np.minimum(self._count(level) - group_starts, self.arity)
        return [
            (group[:offset].tobytes().hex(), group[offset + 1 : length].tobytes().hex())
            for group, offset, length in zip(
                sibling_groups, offsets.tolist(), lengths.tolist()
            )
        ]

    def _count(self, level: int) -> int:
        """Return the number of nodes at ``level``, where the leaves are level 0."""
        return -(-self.width // self.arity**level)

    def _level(self, level: int) -> np.ndarray:
        return self._address(level, np.arange(self._count(level)))

    def _address(self, level: int, index: np.ndarray) -> np.ndarray:
        return node_positions(self.arity, self.height + 1, self.height - level, index)


def to_digest_matrix(data: bytes) -> np.ndarray:
    """Reshape concatenated digests into a byte matrix with one digest per row."""
    return np.frombuffer(data, np.uint8).reshape(-1, DIGEST_BYTES)
