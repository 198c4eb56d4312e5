"""Check which pieces can be adjacent in a BPE encoding.

BPE starts from characters and repeatedly merges the adjacent pair that forms the best-ranked piece,
taking the leftmost on a tie. The result is the only segmentation in which every adjacent pair of
pieces, encoded in isolation, yields those same two pieces. A lattice search can therefore find it
using only pairwise checks.
"""

from functools import cached_property
from itertools import pairwise

import numpy as np

from trialweave.llm.vocabulary import Vocabulary

# Sentinel rank meaning that no merge is possible.
_NO_MERGE_RANK = np.iinfo(np.int32).max

_PAIR_CACHE_SIZE = 1_000_003


class MergeOrder:
    """The BPE merge steps of each piece, stored as first symbol, last symbol and next merge rank."""

    def __init__(self, vocabulary: Vocabulary):
        self._size = len(vocabulary.lengths)
        ids = {
            surface.decode(): piece
            for surface, piece in vocabulary.text_pieces().items()
        }
        rank_by_id = np.unique(-vocabulary.stored_scores, return_inverse=True)[
            1
        ].tolist()
        ranks = {surface: rank_by_id[piece] for surface, piece in ids.items()}

        steps = [(piece, piece, _NO_MERGE_RANK) for piece in range(self._size)]
        self._first_step, self._is_built = np.arange(self._size), np.ones(
            self._size, bool
        )
        for surface, piece in ids.items():
            self._first_step[piece], symbols, rank = len(steps), list(surface), 0
            while rank != _NO_MERGE_RANK:
                pairs = enumerate(map("".join, pairwise(symbols)))
                rank, pos = min(
                    [
                        (_NO_MERGE_RANK, 0),
                        *((ranks[p], i) for i, p in pairs if p in ranks),
                    ]
                )
                steps.append((ids.get(symbols[0], 0), ids.get(symbols[-1], 0), rank))
                self._is_built[piece] = len(symbols) == 1
                symbols[pos : pos + 2] = ["".join(symbols[pos : pos + 2])]
        self._first_symbol, self._last_symbol, self._next_rank = np.array(
            steps, np.int32
        ).T

        merges = [
            (ids[surface[:split]] * self._size + ids[surface[split:]], rank)
            for surface, rank in ranks.items()
            for split in range(1, len(surface))
            if surface[:split] in ids and surface[split:] in ids
        ]
        self._merges, self._merge_ranks = np.array(
            [*sorted(merges), (2**62, _NO_MERGE_RANK)]
        ).T.copy()

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return, for each pair of pieces, whether ``right`` can follow ``left`` in a BPE encoding."""
        pair_keys = self._paired(left, right)
        slots = pair_keys % _PAIR_CACHE_SIZE
        entries = self._remembered.take(slots)
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            entries[misses] = pair_keys[misses] << 1 | self._replay(
                left[misses], right[misses]
            )
            self._remembered[slots[misses]] = entries[misses]
        return entries & 1 == 1

    @cached_property
    def _remembered(self) -> np.ndarray:
        """Direct-mapped cache of recent pair keys, each with its result in the lowest bit."""
        return np.full(_PAIR_CACHE_SIZE, -1)

    def _paired(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * self._size + right

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in BPE order and check that no cross-boundary merge comes first."""
        allowed = self._is_built[right]
        pending = np.arange(len(left))
        left_step = self._first_step[left]
        right_step = self._first_step[right]
        while len(pending):
            boundary_key = self._paired(
                self._last_symbol[left_step], self._first_symbol[right_step]
            )
            idx = np.searchsorted(self._merges, boundary_key)
            boundary_rank = np.where(
                self._merges[idx] == boundary_key,
                self._merge_ranks[idx],
                _NO_MERGE_RANK,
            )
            left_rank = self._next_rank[left_step]
            right_rank = self._next_rank[right_step]
            merges_across = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            allowed[pending[merges_across]] = False

            left_step = left_step + (left_rank <= right_rank)
            right_step = right_step + (left_rank > right_rank)
            active = ~merges_across & (
                np.minimum(left_rank, right_rank) != _NO_MERGE_RANK
            )
            pending = pending[active]
            left_step = left_step[active]
            right_step = right_step[active]
        return allowed
