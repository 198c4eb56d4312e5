"""Lattice of all segmentations of words into vocabulary pieces, with Viterbi and n-best search.

A node is the position after a byte, and an edge is a piece that ends there. All pieces that end at
a node are suffixes of the longest, so the lattice stores only that one. Scores are integers, which
makes sums and ties exact.
"""

from bisect import insort
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from trialweave.llm.batches import to_bytes_and_offsets, lengths_to_offsets
from trialweave.llm.merge_order import MergeOrder
from trialweave.llm.vocabulary import Vocabulary

# Sentinel inserted before each word. This byte never occurs in UTF-8, so no piece can span it.
_WORD_START = 0xFF

_NO_PIECE = -1
_NO_DETOUR_COST = np.iinfo(np.int64).max

# With fewer unfinished words than this, a plain loop is faster than vectorized operations.
_SMALL_WORD_COUNT = 12

_EDGE_CACHE_SIZE = 2**19


class PathEdit(NamedTuple):
    """An edit to the best path: in ``word``, replace ``replaced`` ids at ``start`` with ``ids``."""

    word: int
    start: int
    replaced: int
    ids: list[int]


class PieceTrie:
    """A trie of reversed vocabulary pieces, along with their ``scores``.

    For BPE models, ``penalty`` is subtracted from an edge's score unless its piece is the last one
    in the BPE encoding of the text up to that node.
    """

    def __init__(self, vocabulary: Vocabulary, scores: np.ndarray, penalty: int):
        self.merge_order = MergeOrder(vocabulary) if vocabulary.is_bpe else None
        self.penalty = penalty if self.merge_order else 0
        self.scores = scores
        self.lengths = vocabulary.lengths.copy()
        self.fallback_ids = vocabulary.fallback_ids
        self.unknown_id = vocabulary.processor.unk_id()
        self.lengths[self.fallback_ids] = 1
        self.shorter = np.full(len(scores), _NO_PIECE, np.int32)
        pieces = vocabulary.text_pieces()
        children = [{}]
        parents = [-1]
        piece_at = [_NO_PIECE]
        for surface, piece in pieces.items():
            suffixes = (surface[start:] for start in range(1, len(surface)))
            self.shorter[piece] = next(
                (pieces[s] for s in suffixes if s in pieces), _NO_PIECE
            )
            state = 0
            for byte in reversed(surface):
                if byte not in children[state]:
                    children[state][byte] = len(children)
                    children.append({})
                    parents.append(state)
                    piece_at.append(_NO_PIECE)
                state = children[state][byte]
            piece_at[state] = piece

        # Flatten the transition table, trimming each state's row to the byte range it uses.
        min_bytes = np.array([min(row, default=0) for row in children])
        row_starts = 256 + lengths_to_offsets(
            [max(row, default=-1) for row in children] - min_bytes + 1
        )
        self._rows = (row_starts[:-1] - min_bytes).astype(np.int32)
        self._moves = np.zeros(row_starts[-1] + 256, np.int32)
        for start, row in zip(self._rows.tolist(), children):
            for byte, child in row.items():
                self._moves[start + byte] = child
        self._parents = np.array(parents, np.int32)
        self._piece_at = np.array(piece_at, np.int32)

    def edge_scores(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Score each piece, given the last piece on the best path to its start node."""
        scores = self.scores.take(pieces)
        if self.merge_order:
            scores -= self.penalty * ~self.merge_order.allows(prev_pieces, pieces)
        return scores

    def longest_ending_at(self, data: np.ndarray) -> np.ndarray:
        """Return the longest piece ending at each byte, or the byte's fallback piece if none."""
        longest = self.fallback_ids[data]
        ends = np.arange(len(data))
        states = np.zeros(len(data), np.int32)
        for depth in count():
            next_states = self._moves.take(
                self._rows.take(states) + data.take(ends - depth)
            )
            active = np.flatnonzero(self._parents.take(next_states) == states)
            if not len(active):
                return longest
            ends = ends.take(active)
            states = next_states.take(active)
            pieces = self._piece_at.take(states)
            matched = np.flatnonzero(pieces != _NO_PIECE)
            longest[ends.take(matched)] = pieces.take(matched)


class Lattice:
    """The concatenated lattices of a batch of words, after the forward Viterbi pass.

    ``forward`` holds the best score from a word's start to each node. For each word, ``ids`` is the
    best segmentation, ``scores`` is its score, and ``detours`` is the score gap to the second best.

    Consecutive unknown edges collapse into a single id: nodes after the first are ``silent``.
    """

    def __init__(self, table: PieceTrie, words: pa.Array):
        data, offsets = to_bytes_and_offsets(words)
        self.table = table
        self.starts = offsets[:-1] + np.arange(len(words))
        self.ends = self.starts + np.diff(offsets)
        self.longest = table.longest_ending_at(
            np.insert(data, offsets[:-1], _WORD_START)
        )
        self.forward = np.zeros(len(self.longest), np.int64)
        self.best_piece = self.longest.copy()
        self._run_forward()

        is_unknown = self.longest == table.unknown_id
        is_unknown[self.starts] = False
        self.silent = is_unknown & np.roll(is_unknown, 1)

        self._on_best_path = self._mark_best_paths()
        emits_id = self._on_best_path & ~self.silent
        self._on_best_path[self.starts] = True
        self._ids_through = np.cumsum(emits_id, dtype=np.int32)
        path = np.flatnonzero(emits_id)
        id_offsets = self._ids_through[self.starts]
        self.ids = pa.ListArray.from_arrays(
            np.append(id_offsets, len(path)), self.best_piece[path]
        )
        self.scores = self.forward[self.ends]
        self.detours = np.minimum.reduceat(self._least_losses(path), id_offsets)

    def runners_up(
        self, words: Sequence[int], max_results: int
    ) -> Iterator[tuple[int, list[PathEdit]]]:
        """Yield the next-best segmentations of a word sequence as (score loss, edits) pairs.

        Runs A* from the last node to the first. A hypothesis is ranked by its score so far plus
        the forward score of its node, which is an exact heuristic. Every hypothesis therefore
        corresponds to a result, and the agenda can be capped at the number of results still needed.
        Only a path's detours are stored, since between them it takes each node's best piece.
        """
        starts = self.starts[words].tolist()
        ends = self.ends[words].tolist()
        lifo_counter, agenda = count(0, -1), []
        path_loss = 0
        last_word = len(words) - 1
        last_node = ends[-1]
        detours = ()
        for capacity in range(max_results, 0, -1):
            for word in range(last_word, -1, -1):
                end = last_node if word == last_word else ends[word]
                for loss, node, piece, prev_node in self._side_edges(starts[word], end):
                    if len(agenda) < capacity or path_loss + loss <= agenda[-1][0]:
                        new_detours = (*detours, (word, node, piece))
                        insort(
                            agenda,
                            (
                                path_loss + loss,
                                next(lifo_counter),
                                word,
                                prev_node,
                                new_detours,
                            ),
                        )
                        del agenda[capacity:]
            if not agenda:
                return
            path_loss, _, last_word, last_node, detours = agenda.pop(0)
            yield path_loss, self._edits(detours, starts)

    def _side_edges(self, start: int, node: int) -> Iterator[tuple[int, int, int, int]]:
        """Backtrack to ``start``, yielding (loss, node, piece, previous node) per non-best edge."""
        table, forward = self.table, self.forward
        while node > start:
            best_score = forward.item(node)
            best_piece = self.best_piece.item(node)
            piece = self.longest.item(node)
            while piece != _NO_PIECE:
                if piece != best_piece:
                    prev_node = node - table.lengths.item(piece)
                    score = (
                        forward.item(prev_node)
                        + table.scores.item(piece)
                        - table.penalty
                    )
                    yield best_score - score, node, piece, prev_node
                piece = table.shorter.item(piece)
            node -= table.lengths.item(best_piece)

    def _edits(
        self, detours: Sequence[tuple[int, int, int]], starts: Sequence[int]
    ) -> list[PathEdit]:
        """Follow each detour until it rejoins the best path and return the edits in text order."""
        pending = {(word, node): piece for word, node, piece in detours}
        edits = []
        while pending:
            word, end = max(pending)
            node, ids = end, []
            while (word, node) in pending or not self._on_best_path.item(node):
                piece = pending.pop((word, node), self.best_piece.item(node))
                if not self.silent.item(node):
                    ids.append(piece)
                node -= self.table.lengths.item(piece)
            word_offset, edit_start, edit_end = (
                self._ids_through.item(pos) for pos in (starts[word], node, end)
            )
            edits.append(
                PathEdit(
                    word, edit_start - word_offset, edit_end - edit_start, ids[::-1]
                )
            )
        return edits[::-1]

    def _edges_into(self, nodes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield incoming edges as (indices into ``nodes``, pieces, path scores), longest first."""
        indices = np.arange(len(nodes))
        pieces = self.longest.take(nodes)
        while len(indices):
            prev_nodes = nodes.take(indices) - self.table.lengths.take(pieces)
            scores = self.table.edge_scores(self.best_piece.take(prev_nodes), pieces)
            yield indices, pieces, self.forward.take(prev_nodes) + scores
            pieces = self.table.shorter.take(pieces)
            remaining = np.flatnonzero(pieces != _NO_PIECE)
            indices = indices.take(remaining)
            pieces = pieces.take(remaining)

    def _run_forward(self) -> None:
        """Run the forward pass on all words at once, byte by byte. Ties go to the longer piece."""
        nodes, ends = self.starts + 1, self.ends
        while len(nodes) >= _SMALL_WORD_COUNT:
            edges = self._edges_into(nodes)
            _, best_piece, best_score = (column.copy() for column in next(edges))
            for indices, pieces, scores in edges:
                improved = np.flatnonzero(scores > best_score.take(indices))
                best_score[indices[improved]], best_piece[indices[improved]] = (
                    scores[improved],
                    pieces[improved],
                )
            self.forward[nodes], self.best_piece[nodes] = best_score, best_piece
            nodes, ends = nodes[nodes < ends] + 1, ends[nodes < ends]
        self._finish_forward(
            node for span in map(range, nodes, ends + 1) for node in span
        )

    def _finish_forward(self, nodes: Iterator[int]) -> None:
        table = self.table

        @lru_cache(_EDGE_CACHE_SIZE)
        def score_edge(*piece_pair: int) -> int:
            return table.edge_scores(*np.array(piece_pair)[:, None]).item()

        for node in nodes:
            best, piece = None, self.longest.item(node)
            while piece != _NO_PIECE:
                prev_node = node - table.lengths.item(piece)
                score = self.forward.item(prev_node) + score_edge(
                    self.best_piece.item(prev_node), piece
                )
                if best is None or score > best[0]:
                    best = score, piece
                piece = table.shorter.item(piece)
            self.forward[node], self.best_piece[node] = best

    def _mark_best_paths(self) -> np.ndarray:
        """Return a mask of the nodes where a piece of the word's best segmentation ends."""
        on_path = np.zeros(len(self.longest), bool)
        nodes, starts = self.ends, self.starts
        while len(nodes) >= _SMALL_WORD_COUNT:
            on_path[nodes] = True
            nodes = nodes - self.table.lengths[self.best_piece[nodes]]
            nodes, starts = nodes[nodes > starts], starts[nodes > starts]
        for node, start in zip(nodes.tolist(), starts.tolist()):
            while node > start:
                on_path[node] = True
                node -= self.table.lengths.item(self.best_piece.item(node))
        return on_path

    def _least_losses(self, nodes: np.ndarray) -> np.ndarray:
        """Return the minimum score loss of reaching each node via a piece other than its best."""
        best_score = self.forward[nodes]
        best_piece = self.best_piece[nodes]
        min_losses = np.full(len(nodes), _NO_DETOUR_COST)
        for indices, pieces, scores in self._edges_into(nodes):
            losses = np.where(
                pieces == best_piece[indices],
                _NO_DETOUR_COST,
                best_score[indices] - scores,
            )
            min_losses[indices] = np.minimum(min_losses[indices], losses)
        return min_losses
