"""Near-duplicate detection by SimHash fingerprints and a Gray-order hierarchical index.

Fingerprints are deduplicated first, so exact copies add no search work. They are then partitioned
into cells so that any two within the maximum Hamming distance share a cell; oversized cells are
split recursively in the same way. Spark sorts each cell by Gray rank, and a task indexes and
searches it, emitting only enough edges to connect its components. No step enumerates all pairs
within a component.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    col,
    count,
    explode,
    expr,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from trialweave.functions.base import ColumnOrName
from trialweave.llm.batches import map_texts
from trialweave.llm.expressions import let, null_to_empty, unique_column_name
from trialweave.llm.gray_index import find_component_roots
from trialweave.llm.identity import deduplicate_by_key, row_key
from trialweave.operators.graph import connected_components
from trialweave.operators.joins import join_lookup
from trialweave.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Cells with more fingerprints than this are split. The value does not affect the result.
CELL_SIZE = 50_000

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 65_535


def fingerprint(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a whole text, as a signed integer.

    The text is split on ASCII whitespace, with A to Z lowercased. Each shingle of ``shingle_words``
    consecutive words (or all words, if there are fewer) is joined by spaces and hashed with XXH64.
    A bit is set if it is set in more than half of the hashes. A null or blank text gives 0.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    return map_texts(null_to_empty(text).cast("binary"), hash_batch, "long")


def near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return the ``fingerprint`` and ``component_id`` of each document (``doc_id``, ``text``).

    Fingerprints are linked if they differ in at most ``max_distance`` bits. ``component_id`` is
    the smallest ``doc_id`` in the document's connected component.

    Null and empty texts have fingerprint 0 and are linked like any others. Duplicate rows are
    preserved. Documents with a null id are linked too, but ``component_id`` is null only if the
    component has no other id. Empty input gives empty output. Other columns are ignored. A long
    text is hashed whole by the task that reads it, and only its fingerprint is passed downstream.
    """
    fingerprints = _compute_fingerprints(documents, col("doc_id"), shingle_words)
    min_ranks = _min_rank_per_component(fingerprints, max_distance, cell_size)
    return join_lookup(fingerprints, min_ranks, ["fingerprint"]).toDF(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Keep only the row with the smallest id in each of the :func:`near_duplicate_groups`.

    If that id is duplicated, one of its rows is kept. All columns pass through, including nulls.
    """
    doc_id = col("doc_id")
    content_hash = xxhash64("text")
    key_col = unique_column_name(documents, "key")
    rank = struct(doc_id.isNull().alias("no_id"), doc_id, content_hash.alias("content"))
    fingerprints = _compute_fingerprints(documents, rank, shingle_words)
    min_ranks = _min_rank_per_component(fingerprints, max_distance, cell_size)

    stored_key = row_key(doc_id, col("content")).alias(key_col)
    keys_to_keep = min_ranks.select("first.*").select(stored_key).distinct()
    keyed = documents.withColumn(key_col, row_key(doc_id, content_hash))
    deduplicated = deduplicate_by_key(
        keyed, key_col, fingerprints.select("rank.*").select(stored_key)
    )
    return join_lookup(deduplicated, keys_to_keep, [key_col], "left_semi").drop(key_col)


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return edges (``node``, ``parent``) between distinct fingerprints.

    They give the same connected components as linking every pair within ``max_distance``.
    """
    cells = _partition_into_cells(
        fingerprints, max_distance, max(cell_size, 2**max_distance)
    )
    sorted_cells = (
        cells.repartition("cell")
        .withColumn("gray_rank", gray_rank(col("fingerprint")))
        .sortWithinPartitions("cell", "gray_rank")
    )
    search = partial(_search_cells, max_distance=max_distance)
    return sorted_cells.select("cell", "fingerprint").mapInArrow(
        search, "node long, parent long"
    )


def gray_rank(code: Column) -> Column:
    """Return a sort key that puts 64-bit codes in reflected Gray code order."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(shiftrightunsigned(code, shift))
    return code.bitwiseXOR(-(2**63))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def _compute_fingerprints(
    documents: DataFrame, rank: Column, shingle_words: int
) -> DataFrame:
    fingerprints = documents.select(rank, fingerprint("text", shingle_words))
    return materialize(fingerprints.toDF("rank", "fingerprint"))


def _min_rank_per_component(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its component's minimum ``rank`` as ``first``."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("rank").alias("own"))
    )
    edges = link_fingerprints(distinct.select("fingerprint"), max_distance, cell_size)
    components = connected_components(edges.withColumn("scope", lit(0)))
    components = components.select(col("node").alias("fingerprint"), "group")

    members = materialize(distinct.join(components, "fingerprint", "left"))
    is_linked = col("group").isNotNull()
    min_ranks = (
        members.filter(is_linked).groupBy("group").agg(F.min("own").alias("first"))
    )
    linked = join_lookup(members.filter(is_linked), min_ranks, ["group"]).select(
        "fingerprint", "first"
    )
    return linked.union(members.filter(~is_linked).select("fingerprint", "own"))


def _partition_into_cells(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Assign fingerprints to cells of at most ``cell_size`` so that every close pair shares one.

    Returns (``cell``, ``fingerprint``) rows. The bits that vary within a cell are distributed
    round-robin over ``max_distance + 1`` masks. By the pigeonhole principle, two close fingerprints
    agree under at least one mask, so the cell is split into one subcell per mask and masked value.
    """
    spark = fingerprints.sparkSession
    n_masks = max_distance + 1
    initial_masks = (
        spark.range(1)
        .select(_build_bit_masks(lit(-1).cast("long"), n_masks))
        .first()[0]
    )
    root_cell = fingerprints.withColumns({"cell": lit(0), "masks": lit(initial_masks)})
    pending, finalized = _split_cells(root_cell), []
    while True:
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        oversized = materialize(
            pending.groupBy("cell")
            .agg(count("*").alias("size"), varying_bits.alias("varying"))
            .filter(col("size") > cell_size)
            .select("cell", _build_bit_masks(col("varying"), n_masks).alias("masks"))
        )
        if oversized.isEmpty():
            return reduce(DataFrame.union, finalized, pending)
        with_masks = materialize(join_lookup(pending, oversized, ["cell"]))
        finalized.append(with_masks.filter(col("masks").isNull()).drop("masks"))
        pending = _split_cells(with_masks)


def _build_bit_masks(varying_bits: Column, n_masks: int) -> Column:
    def build_mask(bits: Column, mask_idx: int) -> Column:
        mask_bits = F.filter(bits, lambda _, i: i % n_masks == mask_idx)
        return aggregate(
            mask_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    all_bits = expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    set_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(varying_bits) != 0)
    return let(
        set_bits, lambda bits: array(*[build_mask(bits, i) for i in range(n_masks)])
    )


def _split_cells(cells: DataFrame) -> DataFrame:
    subcell_id = xxhash64("cell", "mask", col("fingerprint").bitwiseAND(col("mask")))
    return cells.withColumn("mask", explode("masks")).select(
        subcell_id.alias("cell"), "fingerprint"
    )


def _search_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for cells, fingerprints in _rebatch_by_cell(batches):
        cell_idx = np.concatenate([[0], np.cumsum(cells[1:] != cells[:-1])])
        parents = fingerprints[
            find_component_roots(fingerprints.view(np.uint64), cell_idx, max_distance)
        ]
        yield pa.record_batch([fingerprints, parents], ["node", "parent"]).filter(
            fingerprints != parents
        )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch rows sorted by cell into arrays that end on cell boundaries."""
    buffer = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        if last_cell_start := np.searchsorted(buffer[0], buffer[0, -1]):
            yield buffer[:, :last_cell_start]
            buffer = buffer[:, last_cell_start:]
    if buffer.size:
        yield buffer
