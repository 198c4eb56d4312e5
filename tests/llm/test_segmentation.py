"""Tests for SentencePiece n-best encoding and decoding."""

import random
import struct
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, array_compact, array_prepend, col, size

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_df,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_multiset, get_sample_tables_dir
from trialweave.llm import jobs
from trialweave.llm.lattice import Lattice, PieceTrie
from trialweave.llm.segmentation import (
    OFF_ORDER_PENALTY,
    decode_pieces,
    encode_pieces,
    nth_best_ids,
    piece_scores,
)
from trialweave.llm.vocabulary import Vocabulary

N_BEST = 6


def n_best(spark, texts, vocabulary) -> list[list[tuple[float, list[int]]]]:
    """Return the (score, ids) pairs of each text's n-best segmentations."""
    encoded = encode_pieces(
        create_documents_df(spark, texts).coalesce(1), vocabulary, n_best=N_BEST
    )
    paths = array_compact(
        array(*[nth_best_ids("encoding", rank + 1) for rank in range(N_BEST)])
    )
    scores = array_prepend("encoding.alternatives.score", col("encoding.score"))
    return [
        list(zip(*row, strict=True)) for row in encoded.select(scores, paths).collect()
    ]


def reference_edge_scores(
    text: str, vocabulary, scores: np.ndarray, pieces: dict
) -> dict[tuple, float]:
    """Return edge scores keyed by (end offset, piece ID), encoding each prefix with SentencePiece."""
    data = (" " + text).encode() if text else b""
    edges = {}
    for end in range(1, len(data) + 1):
        prefix = data[1:end].decode(errors="ignore")
        canonical_piece = (
            vocabulary.processor.encode(prefix)[-1] if prefix else pieces[b" "]
        )
        spans = (data[start:end] for start in range(max(end - 48, 0), end))
        for piece in (matching := [pieces[span] for span in spans if span in pieces]):
            edges[end, piece] = scores[piece] - OFF_ORDER_PENALTY * (
                piece != canonical_piece
            )
        if not matching:
            edges[end, vocabulary.byte_ids[data[end - 1]]] = scores.min()
    return edges


def test_n_best_paths_match_full_lattice_search_and_round_trip(spark, vocabulary):
    long_runs = ["a" * 700, "internationalization" * 30, " " * 100 + "x"]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "🧬",
        "I",
        *long_runs,
        *map(prose, range(20)),
        "the " * 50,
    ]
    scores = piece_scores(vocabulary)
    pieces = vocabulary.text_pieces()
    for text, segmentations in zip(
        texts, n_best(spark, texts, vocabulary), strict=True
    ):
        edges, best_scores = reference_edge_scores(text, vocabulary, scores, pieces), {
            0: [0.0]
        }
        for (end, piece), score in edges.items():
            extended_scores = [
                total + score for total in best_scores[end - vocabulary.lengths[piece]]
            ]
            best_scores[end] = sorted(
                best_scores.get(end, []) + extended_scores, reverse=True
            )[:N_BEST]
        assert [score for score, _ in segmentations] == pytest.approx(
            best_scores[max(best_scores)], abs=1e-4
        )
        assert len({tuple(ids) for _, ids in segmentations}) == len(segmentations)
        for score, ids in segmentations:
            path = zip(vocabulary.lengths[ids].cumsum(), ids)
            assert sum(edges[edge] for edge in path) == pytest.approx(score, abs=1e-4)
            assert vocabulary.processor.decode(ids) == text


def test_best_path_matches_sentencepiece_encoding(spark, vocabulary):
    rng = random.Random(0)
    surfaces = [surface.decode() for surface in vocabulary.text_pieces()]
    runs = [char * length for char in " -=a0\n" for length in range(1, 70)]
    texts = [
        "".join(rng.choices(parts, k=30))
        for parts in (surfaces, surfaces[:900], runs) * 900
    ]
    texts += [*surfaces, *runs, *EDGE_CASE_TEXTS[1:]]
    actual = collect_by_id(
        encode_pieces(create_documents_df(spark, texts), vocabulary, n_best=1),
        "encoding.ids",
    )
    assert [
        actual[doc_id] for doc_id in range(len(texts))
    ] == vocabulary.processor.encode(texts)


def build_tiny_model(model_dir, *, bpe: bool, byte_fallback: bool) -> Vocabulary:
    """Write and load a minimal SentencePiece model protobuf with pieces for a few letters."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    surfaces = "a b c \u2581 ab bc ca abc bca \u2581a \u2581ab \u2581c cc ü aü".split()
    log_probs = np.random.default_rng(1).uniform(-9, -1, len(surfaces))
    scores = -np.arange(len(surfaces)) if bpe else log_probs
    parts = [encode_piece("<unk>", 0, 2)]
    parts += [
        encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256) if byte_fallback
    ]
    parts += [
        encode_piece(surface, score, 1) for surface, score in zip(surfaces, scores)
    ]
    model_type = bytes([0x18, 2 if bpe else 1])
    fallback = bytes([0x98, 0x02, byte_fallback])
    (model_dir / "tiny.model").write_bytes(
        b"".join([*parts, encode_field(2, model_type + fallback)])
    )
    return Vocabulary.load(f"{model_dir}/tiny.model")


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_n_best_matches_sentencepiece(spark, tmp_path, byte_fallback):
    vocabulary = build_tiny_model(tmp_path, bpe=False, byte_fallback=byte_fallback)
    texts = [
        "abcabca",
        "cab  bcc ab",
        "abéca",
        "b",
        "xyz",
        "ab漢字x caü é éabcx",
        "x y",
    ]
    for text, segmentations in zip(
        texts, n_best(spark, texts, vocabulary), strict=True
    ):
        assert [
            ids for _, ids in segmentations
        ] == vocabulary.processor.nbest_encode_as_ids(text, N_BEST)


@pytest.mark.parametrize("bpe", [True, False])
def test_unknown_runs_merge_like_sentencepiece_without_byte_fallback(
    spark, tmp_path, bpe
):
    vocabulary = build_tiny_model(tmp_path, bpe=bpe, byte_fallback=False)
    rng = random.Random(0)
    parts = ["ab", "a", "bca", "ü", " ", "x", "é", "漢", "🧬"]
    texts = ["".join(rng.choices(parts, k=i % 12)) for i in range(600)]
    encoded = encode_pieces(create_documents_df(spark, texts), vocabulary)
    assert collect_by_id(encoded, "encoding.ids") == dict(
        enumerate(vocabulary.processor.encode(texts))
    )
    assert encoded.filter(
        "encoding.round_trip AND array_contains(encoding.ids, 0)"
    ).isEmpty()


def test_decoding_matches_sentencepiece(spark, vocabulary):
    processor = vocabulary.processor
    id_lists = [
        processor.encode(text or "", add_bos=True, add_eos=True)
        for text in EDGE_CASE_TEXTS
    ]
    id_lists += [[], [0, 300], [300, int(vocabulary.byte_ids[0xFF])]]
    ids_df = create_df(
        spark,
        enumerate([*id_lists, None, [None, -1, 10**6]]),
        "number long, ids array<int>",
    )
    decoded = collect_by_id(
        ids_df.withColumn("text", decode_pieces("ids", vocabulary)), "text"
    )
    expected = [*map(processor.decode, id_lists), None, processor.decode([0, 0, 0])]
    assert decoded == dict(enumerate(expected))


def test_sample_documents_round_trip(spark, vocabulary):
    tables_dir = get_sample_tables_dir("sf0.01")
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    encoded = jobs.piece_encodings(spark, tables_dir).filter(
        "round_trip AND n_tokens = size(ids)"
    )
    decoded = encoded.select("doc_id", decode_pieces("ids", vocabulary))
    assert collect_multiset(decoded) == collect_multiset(documents, "doc_id", "text")
    texts = collect_by_id(documents, "text").items()
    assert collect_by_id(encoded, "ids") == {
        n: vocabulary.processor.encode(text) for n, text in texts
    }


def test_n_best_search_uses_bounded_memory_on_long_word(vocabulary):
    trie = PieceTrie(
        vocabulary, (piece_scores(vocabulary) * 1000).astype(np.int64), 10**6
    )
    lattice = Lattice(
        trie, pa.array(["".join(random.Random(0).choices("acgt", k=50_000))])
    )
    tracemalloc.start()
    paths = list(lattice.runners_up([0], 3))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(paths) == 3 and peak_bytes < 50_000


def test_handles_edge_case_rows_and_conflicting_columns(spark, vocabulary):
    texts = [None, "space\u2581mark", prose(1, 500_000), "ab" * 100_000]
    documents = with_conflicting_columns(
        create_df(spark, [(None, text, None) for text in texts * 2])
    )
    encoded = encode_pieces(documents, vocabulary)
    assert encoded.columns == [*documents.columns, "encoding"]
    outcomes = encoded.select("encoding.round_trip", size("encoding.alternatives"))
    assert collect_multiset(outcomes) == {(True, 0): 2, (True, 3): 4, (False, 3): 2}
    assert "Exchange" not in get_physical_plan(outcomes)
    assert encode_pieces(documents.limit(0), vocabulary).isEmpty()
