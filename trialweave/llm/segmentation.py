"""SentencePiece encoding with the n-best segmentations of each whole text, and decoding.

A text is first split at every position that no piece can span, which mostly yields words. Its
lattice is the concatenation of the word lattices, and the forward Viterbi pass runs once per
distinct word in a batch of texts. The n-best paths can differ from the best path only in the n - 1
words whose second-best segmentation loses the least score, so the backward A* search skips all
other words.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    concat,
    get,
    reverse,
    size,
    transform,
    when,
)

from trialweave.functions.base import ColumnOrName, as_column
from trialweave.llm.batches import (
    to_bytes_and_offsets,
    split_at_offsets,
    map_texts,
    lengths_to_offsets,
)
from trialweave.llm.expressions import to_valid_utf8
from trialweave.llm.lattice import Lattice, PieceTrie
from trialweave.llm.vocabulary import Vocabulary

# The lattice stores log-probabilities as fixed-point integers in this unit.
SCORE_UNIT = 2.0**-24

# Penalty for a piece, in a BPE model, where the merge order would have produced a different one.
OFF_ORDER_PENALTY = 1024.0

_ENCODING_SCHEMA = """struct<ids: array<int>, score: double, alternatives: array<struct<score: double,
    edits: array<struct<start: int, replaced: int, ids: array<int>>>>>, round_trip: boolean>"""
_EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "replaced": pa.int32(), "ids": pa.list_(pa.int32())}
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)


def encode_pieces(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    n_best: int = 4,
    text: ColumnOrName = "text",
    into: str = "encoding",
) -> DataFrame:
    """Add a struct column ``into`` with each text's ``n_best`` segmentations, without a shuffle.

    - ``ids``, ``score``: the best segmentation and the sum of its :func:`piece_scores`.
    - ``alternatives``: up to ``n_best - 1`` next-best segmentations, in order. Each has a ``score``
      and the ``edits`` that derive it from the best one; :func:`nth_best_ids` applies them.
    - ``round_trip``: whether decoding ``ids`` reproduces the text. It is false if the model's
      normaliser changes the text (every model reads U+2581 as a space) or if part of the text is
      encoded as the unknown piece.

    The best segmentation matches the output of the model's own encoder. For a BPE model this holds
    because a piece incurs ``OFF_ORDER_PENALTY`` wherever BPE would not end that prefix of the text
    with it; the alternatives are then the likeliest of those that deviate from BPE least often.

    Tie-breaking depends only on the text, so duplicate rows get identical results. A character
    without a piece uses byte fallback. If the model has no byte pieces, a run of such characters
    becomes one unknown piece, which is scored once per byte.

    A null or empty text has no ids and scores 0. A long text is encoded whole by one task, using
    memory linear in its length even if it is a single word. Empty input gives empty output. All
    input columns pass through, including nulls; an existing column named ``into`` is replaced.
    """
    if n_best < 1:
        raise ValueError("n_best must be positive.")
    scores = np.rint(piece_scores(vocabulary) / SCORE_UNIT).astype(np.int64)
    trie = PieceTrie(vocabulary, scores, int(OFF_ORDER_PENALTY / SCORE_UNIT))
    encoder = _Encoder(vocabulary, vocabulary.joined_bytes(), trie, n_best)
    return documents.withColumn(
        into, map_texts(to_valid_utf8(text), encoder.encode, _ENCODING_SCHEMA)
    )


def nth_best_ids(encoding: ColumnOrName, rank: int) -> Column:
    """Return the ids of the segmentation at ``rank`` (1-based), or null if there is none."""
    encoding = as_column(encoding)
    if rank == 1:
        return encoding.ids

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix_start = edit.start + edit.replaced
        suffix = F.slice(ids, suffix_start + 1, size(ids) - suffix_start)
        return concat(F.slice(ids, 1, edit.start), edit.ids, suffix)

    return aggregate(
        reverse(get(encoding.alternatives, rank - 2).edits), encoding.ids, apply_edit
    )


def decode_pieces(ids: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text. A null array gives null.

    Control pieces produce no output. A null or out-of-range id decodes as the model's unknown
    piece, and invalid UTF-8 bytes as U+FFFD.
    """

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        texts = [text.decode(errors="replace") for text in vocabulary.decode(id_lists)]
        return pa.array(texts, pa.string(), mask=np.asarray(id_lists.is_null()))

    def replace_invalid_id(piece_id: Column) -> Column:
        in_range = piece_id.between(0, len(vocabulary.lengths) - 1)
        return when(in_range, piece_id).otherwise(vocabulary.processor.unk_id())

    return arrow_udf(decode_batch, "string")(
        transform(as_column(ids), replace_invalid_id)
    )


def piece_scores(vocabulary: Vocabulary) -> np.ndarray:
    """Return the log-probability of each piece id.

    A unigram model stores these directly. A BPE model stores integers that only define the merge
    order, so its pieces get the Zipf-Mandelbrot probability of their rank, with an offset chosen
    so that one piece always scores higher than two.
    """
    text_ids = vocabulary.text_ids
    log_probs = vocabulary.stored_scores[text_ids]
    if vocabulary.is_bpe:
        weights = 1 / (np.arange(len(text_ids)) + np.sqrt(len(text_ids)))
        log_probs = np.log(weights / weights.sum())
    scores = np.full(len(vocabulary.lengths), log_probs.min() - 10)
    scores[text_ids] = log_probs
    return scores


@dataclass(frozen=True)
class _Encoder:
    vocabulary: Vocabulary
    joined: np.ndarray
    table: PieceTrie
    n_best: int

    def encode(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = to_bytes_and_offsets(self.vocabulary.normalize(texts))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joined[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        first_word_idx = np.searchsorted(word_offsets, text_offsets)
        dict_encoded = pc.dictionary_encode(split_at_offsets(data, word_offsets))
        words = dict_encoded.indices.to_numpy()
        lattice = Lattice(self.table, dict_encoded.dictionary)

        ids_by_word = lattice.ids.take(dict_encoded.indices)
        id_offsets = ids_by_word.offsets.to_numpy()
        ids = pa.ListArray.from_arrays(id_offsets[first_word_idx], ids_by_word.values)
        scores = np.diff(lengths_to_offsets(lattice.scores[words])[first_word_idx])
        alternatives = [
            self._alternatives(lattice, words[start:end], id_offsets[start:end], score)
            for (start, end), score in zip(
                pairwise(first_word_idx.tolist()), scores.tolist()
            )
        ]
        decoded = pa.array(self.vocabulary.decode(ids), pa.large_binary())
        round_trip = pc.equal(decoded, texts.cast(pa.large_binary()))
        return pa.StructArray.from_arrays(
            [
                ids,
                scores * SCORE_UNIT,
                pa.array(alternatives, _ALTERNATIVES_TYPE),
                round_trip,
            ],
            ["ids", "score", "alternatives", "round_trip"],
        )

    def _alternatives(
        self,
        lattice: Lattice,
        words: np.ndarray,
        id_offsets: np.ndarray,
        best_score: int,
    ) -> list[tuple]:
        """Return a text's next-best paths, given its words and their offsets in the best path."""
        positions = np.sort(
            np.argsort(lattice.detours[words], kind="stable")[: self.n_best - 1]
        )
        if not len(positions):
            return []
        starts = (id_offsets[positions] - id_offsets[0]).tolist()
        return [
            (
                (best_score - score_gap) * SCORE_UNIT,
                [
                    (starts[edit.word] + edit.start, edit.replaced, edit.ids)
                    for edit in edits
                ],
            )
            for score_gap, edits in lattice.runners_up(
                words[positions], self.n_best - 1
            )
        ]
