"""Detection of context-independent token boundaries for SentencePiece and JSON tokenizers.

A boundary is stable if every encoding splits there and the text on one side cannot affect the
tokens on the other. Each model type has its own criterion for guaranteeing this.
"""

import json
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import lit, replace
from tokenizers import Tokenizer

from trialweave.llm.batches import lengths_to_offsets
from trialweave.llm.vocabulary import SPACE_MARKER, Vocabulary

Model = Vocabulary | Tokenizer

# JSON normalizers that never use context across a space, and pre-tokenizers that split at spaces.
_LOCAL_NORMALIZERS = {"Lowercase", "NFC", "NFD", "NFKC", "NFKD"}
_WORD_PRE_TOKENIZERS = {
    "BertPreTokenizer",
    "ByteLevel",
    "Whitespace",
    "WhitespaceSplit",
}

_SINGLE_SPACE_PATTERN = re.compile(r"(?<=[\w!-~]) (?=[\w!-~])")


class TokenBoundaries(NamedTuple):
    """A text's total token count and stable boundaries.

    ``places`` holds the byte offset of each boundary and ``tokens`` the number of tokens before it.
    """

    n_tokens: int
    places: np.ndarray
    tokens: np.ndarray


def load_model(model_file: str | None = None) -> Model:
    """Load a ``.json`` tokenizer, or otherwise a SentencePiece model via :meth:`Vocabulary.load`."""
    is_json = model_file is not None and model_file.endswith(".json")
    return Tokenizer.from_file(model_file) if is_json else Vocabulary.load(model_file)


class SentencePieceCounter:
    """Token counter for a SentencePiece model.

    A boundary is stable if no vocabulary piece contains the byte pair that spans it.
    """

    has_boundaries = True

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._joined = vocabulary.joined_bytes()

    @staticmethod
    def as_read(text: Column) -> Column:
        """Replace the model's space marker with a space, which does not change the tokens."""
        return replace(text, lit(SPACE_MARKER), lit(" "))

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``."""
        return len(self._vocabulary.processor.encode(text))

    def boundaries(self, text: str) -> TokenBoundaries:
        """Encode ``text`` and find its stable boundaries.

        If the model's normalizer alters the text, offsets are unreliable and no boundary is stable.
        """
        vocabulary = self._vocabulary
        text_bytes = text.encode()
        token_ids = np.array(vocabulary.processor.encode(text), np.int32)
        offsets = lengths_to_offsets(vocabulary.lengths[token_ids]) - len(
            vocabulary.prefix
        )
        is_lossless = vocabulary.decode(pa.array([token_ids])) == [text_bytes]
        indices = np.flatnonzero(
            (0 < offsets) & (offsets < len(text_bytes)) & is_lossless
        )
        data = np.frombuffer(text_bytes, np.uint8)
        indices = indices[
            ~self._joined[data[offsets[indices] - 1], data[offsets[indices]]]
        ]
        return TokenBoundaries(len(token_ids), offsets[indices], indices)


class JsonTokenizerCounter:
    """Token counter for a JSON tokenizer, with post-processing, truncation and padding disabled.

    If the tokenizer is known to encode word by word, a boundary before a single space is stable.
    """

    def __init__(self, tokenizer: Tokenizer):
        config = json.loads(tokenizer.to_str())
        config.update(post_processor=None, truncation=None, padding=None)
        self._tokenizer = Tokenizer.from_str(json.dumps(config))
        self.has_boundaries = _encodes_word_by_word(config)

    @staticmethod
    def as_read(text: Column) -> Column:
        """Return the text unchanged, since the tokenizer's offsets refer to the original text."""
        return text

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``."""
        return len(self._tokenizer.encode(text))

    def boundaries(self, text: str) -> TokenBoundaries:
        """Encode ``text`` and find its stable boundaries, converting character offsets to bytes."""
        ends = [end for _, end in self._tokenizer.encode(text).offsets]
        spaces = np.array(
            [match.start() for match in _SINGLE_SPACE_PATTERN.finditer(text)], np.int64
        )
        byte_offsets = np.flatnonzero(
            np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        )
        return TokenBoundaries(
            len(ends), byte_offsets[spaces], np.searchsorted(ends, spaces, "right")
        )


def _encodes_word_by_word(config: dict) -> bool:
    def get_steps(component: str, sequence_key: str) -> list[dict]:
        return (
            config[component].get(sequence_key, [config[component]])
            if config[component]
            else []
        )

    first_step = get_steps("pre_tokenizer", "pretokenizers")[:1]
    added_tokens = config["added_tokens"]
    return (
        all(
            step["type"] in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and any(
            step["type"] in _WORD_PRE_TOKENIZERS and step.get("use_regex", True)
            for step in first_step
        )
        and not any(
            " " in token["content"] or token["rstrip"] for token in added_tokens
        )
    )
