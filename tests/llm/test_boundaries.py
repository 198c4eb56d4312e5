"""Tests for stable boundaries in JSON tokenizers and chunked token counts merged at them."""

import os
import random

import pytest
from tokenizers import AddedToken, Tokenizer, normalizers, pre_tokenizers

from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, create_documents_df, prose
from trialweave.llm.boundaries import JsonTokenizerCounter, load_model
from trialweave.llm.token_counts import count_tokens

pytestmark = pytest.mark.usefixtures("tokenizer_folder")

TEXT_FRAGMENTS = [
    *EDGE_CASE_TEXTS[1:],
    *" " * 9,
    "  ",
    "\n",
    "'s",
    "'",
    "ll",
    "42",
    "▁",
    "漢",
    "<|endoftext|>",
]


def load_tokenizer(name: str = "byte_bpe_50k") -> Tokenizer:
    return load_model(os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json"))


def generate_edge_case_texts(n_fragments: int) -> list[str]:
    return [
        "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=n_fragments))
        for seed in range(60)
    ]


def test_splitting_at_stable_boundary_preserves_token_ids():
    tokenizer = load_tokenizer()
    counter = JsonTokenizerCounter(tokenizer)
    for text in generate_edge_case_texts(60):
        ids = tokenizer.encode(text).ids
        text_bytes = text.encode()
        boundaries = counter.boundaries(text)
        assert boundaries.n_tokens == len(ids) and len(boundaries.places)
        for byte_offset, token_offset in zip(boundaries.places, boundaries.tokens):
            assert (
                tokenizer.encode(text_bytes[:byte_offset].decode()).ids
                == ids[:token_offset]
            )
            assert (
                tokenizer.encode(text_bytes[byte_offset:].decode()).ids
                == ids[token_offset:]
            )


def test_no_stable_boundaries_when_tokenizer_steps_can_span_whitespace():
    with_phrase, with_rstrip, with_replace, without_regex = tokenizers = [
        load_tokenizer() for _ in range(4)
    ]
    with_phrase.add_tokens(["two words"])
    with_rstrip.add_tokens([AddedToken("<mask>", rstrip=True)])
    with_replace.normalizer = normalizers.Sequence(
        [normalizers.NFC(), normalizers.Replace("a b", "")]
    )
    without_regex.pre_tokenizer = pre_tokenizers.ByteLevel(use_regex=False)
    assert not any(
        JsonTokenizerCounter(tokenizer).has_boundaries for tokenizer in tokenizers
    )


@pytest.mark.parametrize(
    ("name", "is_cut"), [("byte_bpe_50k", True), ("word_bpe_49k", False)]
)
def test_token_counts_match_full_text_encoding(spark, name, is_cut):
    tokenizer = load_tokenizer(name)
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_edge_case_texts(200),
        prose(1, 9000),
        "ab" * 300,
    ]
    expected = [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]
    tokenizer.enable_truncation(8)
    tokenizer.enable_padding(length=8)

    counts_df = count_tokens(
        create_documents_df(spark, texts), tokenizer, chunk_bytes=200, overlap_bytes=40
    )
    assert collect_by_id(counts_df, "n_tokens") == dict(enumerate(expected))
    assert counts_df.filter("n_chunks > 100").isEmpty() != is_cut
