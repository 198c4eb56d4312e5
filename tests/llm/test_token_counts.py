"""Tests for token counting over overlapping chunks."""

import random

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_df,
    create_documents_df,
    prose,
    read_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_multiset, get_sample_tables_dir
from trialweave.llm import jobs
from trialweave.llm.token_counts import count_tokens


@pytest.mark.parametrize(("chunk_bytes", "overlap_bytes"), [(3, 2), (16, 8), (64, 40)])
def test_chunked_counts_match_full_text_counts(
    spark, vocabulary, chunk_bytes, overlap_bytes
):
    rng = random.Random(chunk_bytes)
    fragments = [
        "the",
        "ing",
        "a",
        " ",
        "  ",
        "\n",
        ";\r",
        "é",
        "漢",
        "🧬",
        "\u2581",
        "12",
        "<s>",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 150))) for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a" * 5001,
        " " * 3000,
        "🧬" * 500,
        prose(1, 2000),
    ]
    chunk_options = {"chunk_bytes": chunk_bytes, "overlap_bytes": overlap_bytes}
    counts = count_tokens(
        create_documents_df(spark, texts), vocabulary, **chunk_options
    )
    encode = vocabulary.processor.encode
    expected = [
        (n, len((t or "").encode()), len(encode(t or ""))) for n, t in enumerate(texts)
    ]
    assert collect_multiset(counts, "doc_id", "n_bytes", "n_tokens") == to_multiset(
        expected
    )


def test_overlap_widens_only_for_texts_with_misaligned_chunks(spark, vocabulary):
    base_text = prose(1, 20_000)[:100_000]
    texts = [base_text, base_text[:900] + "a" * 300 + base_text[1200:], "a" * 100_000]
    counts = count_tokens(
        create_documents_df(spark, texts),
        vocabulary,
        chunk_bytes=1000,
        overlap_bytes=50,
    )
    assert collect_by_id(counts, "n_chunks") == {0: 100, 1: 31, 2: 1}
    expected = map(len, vocabulary.processor.encode(texts))
    assert collect_by_id(counts, "n_tokens") == dict(enumerate(expected))


def test_counts_match_sentencepiece_on_sample_data(spark, vocabulary):
    tables_dir = get_sample_tables_dir("sf0.01")
    texts = {row["doc_id"]: row["text"] for row in read_rows(tables_dir, "documents")}
    counts = {
        doc_id: len(vocabulary.processor.encode(text)) for doc_id, text in texts.items()
    }
    expected = [
        (n, len(texts[n].encode()), count, count > 4096) for n, count in counts.items()
    ]
    assert collect_multiset(
        jobs.token_counts(spark, tables_dir).drop("n_chunks")
    ) == to_multiset(expected)


def test_handles_edge_case_rows_and_conflicting_columns(spark, vocabulary):
    texts = [None, prose(1), prose(2, 300_000)] * 2
    documents = with_conflicting_columns(
        create_df(spark, [(None, text, None) for text in texts])
    )
    counts = count_tokens(documents, vocabulary, columns=documents.columns)
    assert counts.columns == [*documents.columns, "n_bytes", "n_tokens", "n_chunks"]
    expected = [(text, len(vocabulary.processor.encode(text or ""))) for text in texts]
    assert collect_multiset(counts, "text", "n_tokens") == to_multiset(expected)
    assert count_tokens(documents.limit(0), vocabulary).isEmpty()
