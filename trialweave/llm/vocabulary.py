"""A SentencePiece model as arrays that tasks can index by piece id."""

import os
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from trialweave.llm.batches import (
    to_bytes_and_offsets,
    split_at_offsets,
    lengths_to_offsets,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece's whitespace symbol. Literal occurrences in input text are also treated as spaces.
SPACE_MARKER = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for the pieces of a SentencePiece model.

    ``surfaces`` holds each id's surface form as bytes, with plain spaces, and ``lengths`` holds its
    byte length. ``text_ids`` are the pieces that can match text, and ``byte_ids`` are the
    byte-fallback pieces, indexed by byte value.
    """

    processor: SentencePieceProcessor
    surfaces: pa.Array
    lengths: np.ndarray
    text_ids: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def load(cls, model_file: str | None = None) -> "Vocabulary":
        """Load a ``.model`` file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

        The model is serialized to the executors, so the file only needs to exist on the driver.
        """
        model_file = model_file or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_MODEL
        )
        processor = SentencePieceProcessor(model_file=model_file)
        surfaces, text_ids, byte_ids = [], [], []
        for piece_id in range(processor.vocab_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                byte_ids.append(piece_id)
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(SPACE_MARKER, " ").encode())
                if not processor.is_unused(piece_id):
                    text_ids.append(piece_id)
        return cls(
            processor,
            pa.array(surfaces, pa.large_binary()),
            np.array([len(surface) for surface in surfaces]),
            np.array(text_ids),
            np.array(sorted(byte_ids, key=surfaces.__getitem__), np.int32),
        )

    @property
    def stored_scores(self) -> np.ndarray:
        """Each id's log-probability in a unigram model, or its merge priority in a BPE model."""
        return np.array(
            [
                self.processor.get_score(piece_id)
                for piece_id in range(len(self.lengths))
            ]
        )

    @property
    def is_bpe(self) -> bool:
        """Whether this is a BPE model, inferred from all scores being integers (merge ranks)."""
        return not np.any(self.stored_scores % 1)

    @property
    def fallback_ids(self) -> np.ndarray:
        """The fallback id for each byte value: its byte piece, or else the unknown piece."""
        unknown_ids = np.full(256, self.processor.unk_id(), np.int32)
        return self.byte_ids if len(self.byte_ids) else unknown_ids

    @property
    def prefix(self) -> bytes:
        """The dummy prefix (a space) that the model prepends to text, or empty if it adds none."""
        return b" " if self.processor.normalize("a").startswith(SPACE_MARKER) else b""

    def text_pieces(self) -> dict[bytes, int]:
        """Return a mapping from surface form to id for every piece that can match text."""
        return dict(
            zip(self.surfaces.take(self.text_ids).to_pylist(), self.text_ids.tolist())
        )

    def joined_bytes(self) -> np.ndarray:
        """Return a 256x256 mask of the byte pairs that can be adjacent in a piece or character.

        Any other pair is a token boundary in every segmentation, so the two sides can be tokenized
        independently. Without byte fallback, one unknown piece spans a whole run of characters.
        """
        can_join = np.zeros((256, 256), bool)
        pieces = self.text_pieces()
        for left, right in {pair for piece in pieces for pair in pairwise(piece)}:
            can_join[left, right] = True
        can_join[:, 0x80:0xC0] = True
        if not len(self.byte_ids):
            can_join[
                :, [byte for byte in range(256) if bytes([byte]) not in pieces]
            ] = True
        return can_join

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalization, replacing space markers with plain spaces."""
        normalized = (self.processor.normalize(text) for text in texts.to_pylist())
        return pa.array(
            (text.replace(SPACE_MARKER, " ") for text in normalized), pa.large_string()
        )

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """Decode each list of ids to UTF-8 bytes."""
        flat_ids = ids.flatten().to_numpy()
        data, piece_offsets = to_bytes_and_offsets(self.surfaces.take(flat_ids))
        offsets = piece_offsets[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        first_nonempty = np.searchsorted(piece_offsets, offsets, side="right") - 1
        prefix = self.prefix
        is_text = np.isin(np.append(flat_ids, -1)[first_nonempty], self.text_ids)
        texts = zip(split_at_offsets(data, offsets).to_pylist(), is_text)
        return [
            text.removeprefix(prefix) if has_prefix else text
            for text, has_prefix in texts
        ]
