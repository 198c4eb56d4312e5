"""Exact token counts, with long texts split into overlapping chunks and encoded in parallel.

Tokenization is unreliable near the ends of a chunk, where the encoder lacks context. It is exact
between stable boundaries (see :mod:`trialweave.llm.boundaries`), so adjacent chunks are spliced at
a boundary common to both encodings. If an overlap (a "seam") has no common boundary, the text is
retried with larger overlaps, and ultimately as a single chunk.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    element_at,
    get,
    greatest,
    inline,
    length,
    lit,
    octet_length,
    sequence,
    sha2,
    struct,
    substr,
    transform,
    when,
)

from trialweave.functions.base import ColumnOrName, quoted
from trialweave.llm.batches import map_texts, slices
from trialweave.llm.boundaries import Model, SentencePieceCounter, JsonTokenizerCounter
from trialweave.llm.expressions import (
    let,
    null_to_empty,
    to_valid_utf8,
    unique_column_name,
)
from trialweave.llm.vocabulary import Vocabulary
from trialweave.operators.joins import join_lookup
from trialweave.workspace import materialize

_OVERLAP_GROWTH_FACTOR = 16

# One row per chunk and seam: the stable boundary offsets and the chunk's token count before each.
_SEAM_SIDES_SCHEMA = (
    "digest string, seam long, sign long, places array<long>, tokens array<long>"
)
_SEAM_SIDE_TYPE = pa.struct(
    {
        "digest": pa.string(),
        "seam": pa.int64(),
        "sign": pa.int64(),
        "places": pa.list_(pa.int64()),
        "tokens": pa.list_(pa.int64()),
    }
)


def count_tokens(
    documents: DataFrame,
    model: Model,
    *,
    text: ColumnOrName = "text",
    columns: Sequence[str] = ("doc_id",),
    chunk_bytes: int = 32 * 1024,
    overlap_bytes: int = 128,
) -> DataFrame:
    """Return ``columns`` plus ``n_bytes``, ``n_tokens`` and ``n_chunks`` for each document.

    The count matches encoding the whole text without BOS or EOS tokens, regardless of
    ``chunk_bytes`` and ``overlap_bytes``. Single-chunk texts are counted without a shuffle; longer
    texts are shuffled and deduplicated so that each is encoded once. Texts are never split for a
    JSON tokenizer that has no provably stable boundaries.

    Null text is treated as empty and has zero tokens. There is one output row per input row,
    including duplicates and null ids, and empty input gives empty output. Other columns are ignored
    regardless of name. Any of ``columns`` named the same as an output column is overwritten.
    """
    if not 0 < overlap_bytes <= chunk_bytes:
        raise ValueError("overlap_bytes must be between 1 and chunk_bytes.")
    counter = (
        SentencePieceCounter(model)
        if isinstance(model, Vocabulary)
        else JsonTokenizerCounter(model)
    )
    text = null_to_empty(text)
    encoder = _ChunkEncoder(counter)
    is_long = (
        octet_length(text) > chunk_bytes + overlap_bytes
    ) & counter.has_boundaries
    digest = sha2(text, 256)
    text_bytes = counter.as_read(to_valid_utf8(text)).cast("binary")
    long_texts = documents.filter(is_long).select(
        digest.alias("digest"), text_bytes.alias("text")
    )
    chunked_counts = _count_in_chunks(long_texts, encoder, chunk_bytes, overlap_bytes)

    key_col, size_col, short_count_col, lookup_col = (
        unique_column_name(documents, n) for n in ("digest", "size", "own", "found")
    )
    rows = materialize(
        documents.select(
            *map(quoted, columns),
            when(is_long, digest).alias(key_col),
            octet_length(text).cast("long").alias(size_col),
            map_texts(to_valid_utf8(when(~is_long, text)), encoder.count, "long").alias(
                short_count_col
            ),
        )
    )
    lookup = chunked_counts.select("digest", struct("n_tokens", "n_chunks")).toDF(
        key_col, lookup_col
    )
    long_rows = join_lookup(rows.filter(col(key_col).isNotNull()), lookup, [key_col])
    counts = {
        "n_bytes": col(size_col),
        "n_tokens": when(col(key_col).isNull(), col(short_count_col)).otherwise(
            col(lookup_col).n_tokens
        ),
        "n_chunks": coalesce(col(lookup_col).n_chunks, lit(1)),
    }
    all_rows = long_rows.unionByName(
        rows.filter(col(key_col).isNull()), allowMissingColumns=True
    )
    return all_rows.withColumns(counts).drop(
        key_col, size_col, short_count_col, lookup_col
    )


@dataclass(frozen=True)
class _ChunkEncoder:
    counter: SentencePieceCounter | JsonTokenizerCounter

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        return pa.array(map(self.counter.count, texts.to_pylist()), pa.int64())

    def sides(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit two rows per chunk, with the stable boundaries in its start and end seams."""
        for batch in batches:
            for row_slice in slices(batch["chunk"]):
                sides = [
                    side
                    for row in batch[row_slice].to_pylist()
                    for side in self._sides(**row)
                ]
                yield pa.RecordBatch.from_struct_array(pa.array(sides, _SEAM_SIDE_TYPE))

    def _sides(
        self,
        digest: str,
        chunk: bytes,
        start: int,
        overlap: int,
        next_start: int | None,
    ) -> Iterator[tuple]:
        """Yield a chunk's seam rows. The text's start and end are one-sided and always align."""
        text = chunk.decode(
            errors="ignore"
        )  # Drop partial UTF-8 characters at either end.
        n_tokens, offsets, token_counts = self.counter.boundaries(text)
        offsets = offsets + start + chunk.find(text.encode())
        for seam, sign, edge_token_count in ((start, -1, 0), (next_start, 1, n_tokens)):
            if seam:
                in_overlap = (seam <= offsets) & (offsets < seam + overlap)
                yield digest, seam, sign, offsets[in_overlap], token_counts[in_overlap]
            else:
                yield digest, seam, sign, [0], [edge_token_count]


def _count_in_chunks(
    texts: DataFrame, encoder: _ChunkEncoder, stride: int, overlap: int
) -> DataFrame:
    """Return ``n_tokens`` and ``n_chunks`` for each distinct text ``digest``."""
    results, chunk_keys = [], ["digest", "start"]
    while True:
        chunks = texts.select(
            "digest", inline(_split_into_chunks(col("text"), stride, overlap))
        )
        sides = chunks.dropDuplicates(chunk_keys).mapInArrow(
            encoder.sides, _SEAM_SIDES_SCHEMA
        )
        counts = materialize(_merge_chunk_counts(sides))
        results.append(counts.filter(col("n_tokens").isNotNull()))
        unaligned = counts.filter(col("n_tokens").isNull()).select("digest")
        if unaligned.isEmpty():
            return reduce(DataFrame.union, results)
        retry_texts = join_lookup(texts, unaligned, ["digest"], "left_semi")
        texts = materialize(retry_texts.dropDuplicates(["digest"]))
        overlap *= _OVERLAP_GROWTH_FACTOR
        stride = max(stride, 4 * overlap)


def _split_into_chunks(text: Column, stride: int, overlap: int) -> Column:
    """Split text into chunks that start every ``stride`` bytes and overlap by ``overlap`` bytes."""
    chunk_size = min(stride + overlap, 2**31 - 1)

    def build_chunks(data: Column) -> Column:
        max_start = greatest(length(data).cast("long") - overlap - 1, lit(0))

        def build_chunk(start: Column) -> Column:
            return struct(
                substr(data, (start + 1).cast("int"), lit(chunk_size)).alias("chunk"),
                start.alias("start"),
                lit(overlap).alias("overlap"),
                when(start + stride <= max_start, start + stride).alias("next_start"),
            )

        return transform(sequence(lit(0), max_start, lit(stride)), build_chunk)

    return let(text, build_chunks)


def _merge_chunk_counts(sides: DataFrame) -> DataFrame:
    """Sum each chunk's tokens between its splice points; null if any seam fails to align."""

    def count_at_splice(seam_sides: Column) -> Column:
        splice_offset = array_min(
            array_intersect(seam_sides[0].places, element_at(seam_sides, -1).places)
        )

        def add_signed_count(acc: Column, side: Column) -> Column:
            index = array_position(side.places, splice_offset).cast("int") - 1
            return acc + side.sign * get(side.tokens, index)

        return aggregate(seam_sides, lit(0).cast("long"), add_signed_count)

    all_aligned = F.count("tokens") == F.count("*")
    return (
        sides.groupBy("digest", "seam")
        .agg(collect_list(struct("sign", "places", "tokens")).alias("both"))
        .select("digest", count_at_splice(col("both")).alias("tokens"))
        .groupBy("digest")
        .agg(when(all_aligned, F.sum("tokens")), F.count("*") - 1)
        .toDF("digest", "n_tokens", "n_chunks")
    )
