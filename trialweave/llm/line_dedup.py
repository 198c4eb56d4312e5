"""Cross-document line deduplication for boilerplate such as menus, notices and signatures.

Lines are hashed, then range-partitioned and sorted by hash, document and position. All occurrences
of a line form a contiguous run, starting with the document that keeps it, and tasks stream through
the runs. A very frequent line spans several partitions, which avoids skew.

The result is a run-length encoded bitmap per document, computed without shuffling any line text.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_distinct,
    desc_nulls_last,
    flatten,
    get,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from trialweave.llm.expressions import fold_case, let, null_to_empty, unique_column_name
from trialweave.llm.identity import row_key
from trialweave.operators.joins import join_lookup
from trialweave.workspace import IterationCheckpointer

_WHITESPACE = " \t\n\x0b\x0c\r"

# SHA-256 prefix length used to compare lines. Collision risk is negligible even at a trillion lines.
_HASH_BYTES = 16


def drop_repeated_lines(
    documents: DataFrame,
    *,
    min_length: int = 40,
    min_documents: int = 5,
    into: str = "lines"
) -> DataFrame:
    """Remove the duplicate lines found by :func:`compute_keep_bitmaps` from each document's ``text``.

    Adds a struct column ``into`` with the original ``n_lines``, ``n_dropped`` and the bitmap's
    ``flips``. Text becomes empty if all its lines are dropped, and null text stays null. All rows
    are returned, including duplicates. Other columns are preserved regardless of name, including
    nulls; an existing column named ``into`` is replaced.

    The bitmaps are broadcast if their stored size allows. Otherwise the texts are shuffled once.
    """
    key_col, flips_col, result_col = (
        unique_column_name(documents, name) for name in ("key", "flips", "cut")
    )
    bitmaps = compute_keep_bitmaps(
        documents, min_length=min_length, min_documents=min_documents
    )
    bitmaps = bitmaps.select("key", "flips").toDF(key_col, flips_col)
    joined = join_lookup(
        documents.withColumn(key_col, _document_key(xxhash64("text"))),
        bitmaps,
        [key_col],
    )

    def apply_bitmap(lines: Column) -> Column:
        flips = coalesce(flips_col, array())
        needs_rewrite = col(flips_col).isNotNull() & col("text").isNotNull()

        def build_result(kept_lines: Column) -> Column:
            return struct(
                when(needs_rewrite, concat_ws("\n", kept_lines)).alias("text"),
                size(lines).cast("long").alias("n_lines"),
                (size(lines) - size(kept_lines)).cast("long").alias("n_dropped"),
                flips.alias("flips"),
            )

        return let(filter_by_bitmap(lines, flips), build_result)

    return (
        joined.withColumn(result_col, let(_split_lines(), apply_bitmap))
        .withColumn("text", coalesce(col(result_col).text, "text"))
        .withColumn(into, col(result_col).dropFields("text"))
        .drop(key_col, flips_col, result_col)
    )


def compute_keep_bitmaps(
    documents: DataFrame, *, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Compute a keep bitmap for each row of ``documents`` (``doc_id``, ``text``) with lines to drop.

    Texts are split on line feeds. Lines are compared after lowercasing A to Z and trimming ASCII
    whitespace. A normalised line that has at least ``min_length`` code points and appears in at
    least ``min_documents`` documents is kept only in the document with the highest id, which
    retains all of its occurrences.

    ``flips`` lists the zero-based positions where the bitmap toggles. The initial state is "keep",
    so ``[2, 5]`` drops lines 2 to 4. ``key`` distinguishes rows with the same ``doc_id``.

    Null or empty text counts as one empty line. A long text is split in full by the task that reads
    it. Rows with the same id count as one document, and a null id ranks lowest. Empty input gives
    empty output.
    """
    if min_documents < 1:
        raise ValueError("min_documents must be positive.")
    checkpointer = IterationCheckpointer()
    occurrences = checkpointer.store(_hash_line_occurrences(documents, min_length))
    # Use ``split`` as the last range key so even a heavily duplicated row spans several partitions.
    sort_keys = ["line", desc_nulls_last("doc_id"), "content", "position"]
    partitioned = occurrences.repartitionByRange(*sort_keys, "split").drop("split")
    partitioned = partitioned.sortWithinPartitions(*sort_keys)
    scan_runs = partial(_scan_sorted_runs, min_documents=min_documents)
    scanned = checkpointer.store(partitioned.mapInArrow(scan_runs, partitioned.schema))

    is_pending = col("line").isNotNull()
    dropped = scanned.filter(~is_pending).union(
        _merge_boundary_runs(scanned.filter(is_pending), min_documents)
    )
    positions = collect_set("position")
    next_positions = transform(positions, lambda position: position + 1)
    flips = concat(
        array_except(positions, next_positions), array_except(next_positions, positions)
    )
    bitmaps = dropped.groupBy("doc_id", "content").agg(sort_array(flips).alias("flips"))
    return checkpointer.store(
        bitmaps.select("doc_id", _document_key(col("content")).alias("key"), "flips")
    )


def filter_by_bitmap(items: Column, flips: Column) -> Column:
    """Filter the ``items`` array by the run-length encoded keep bitmap ``flips``."""

    def slice_kept_range(flip_index: Column) -> Column:
        start = coalesce(get(flips, flip_index - 1), lit(0))
        return F.slice(
            items, start + 1, coalesce(get(flips, flip_index), size(items)) - start
        )

    return flatten(transform(sequence(lit(0), size(flips), lit(2)), slice_kept_range))


def _split_lines() -> Column:
    return split(null_to_empty("text"), "\n")


def _document_key(content_hash: Column) -> Column:
    return row_key(col("doc_id"), content_hash)


def _hash_line_occurrences(documents: DataFrame, min_length: int) -> DataFrame:
    """Hash each ``line`` that meets ``min_length``, keeping its row identifiers and ``position``."""
    digest = substring(sha2(fold_case("line"), 256), 1, 2 * _HASH_BYTES)
    return (
        documents.select(
            "doc_id", xxhash64("text").alias("content"), _split_lines().alias("lines")
        )
        .select("doc_id", "content", posexplode("lines").alias("position", "line"))
        .withColumn("line", btrim("line", lit(_WHITESPACE)))
        .filter(length("line") >= min_length)
        .withColumns({"line": unhex(digest), "split": spark_partition_id()})
    )


def _scan_sorted_runs(
    batches: Iterator[pa.RecordBatch], min_documents: int
) -> Iterator[pa.RecordBatch]:
    """Scan sorted occurrences and yield those to drop (``line`` set to null) and those still pending.

    The first and last run of a batch may continue in other batches. Their first ``min_documents``
    documents are left pending, which is enough to resolve the whole run. The line is always dropped
    from any later documents.
    """
    for batch in filter(len, batches):
        is_run_start = _differs_from_previous(batch["line"])
        run_ids = np.cumsum(is_run_start) - 1
        run_starts = np.flatnonzero(is_run_start)
        doc_counter = np.cumsum(is_run_start | _differs_from_previous(batch["doc_id"]))
        doc_rank = doc_counter - doc_counter[run_starts][run_ids]
        is_frequent = (
            np.maximum.reduceat(doc_rank, run_starts)[run_ids] + 1 >= min_documents
        )
        is_pending = ((run_ids == 0) | (run_ids == run_ids[-1])) & (
            doc_rank < min_documents
        )
        pending_hashes = pc.if_else(is_pending, batch["line"], None)
        batch = batch.set_column(
            batch.schema.get_field_index("line"), "line", pending_hashes
        )
        yield batch.filter(is_pending | (is_frequent & (doc_rank > 0)))


def _differs_from_previous(values: pa.Array) -> np.ndarray:
    differs = np.zeros(len(values), bool)
    differs[0] = True
    differs[pc.run_end_encode(values).run_ends.to_numpy()[:-1]] = True
    return differs


def _merge_boundary_runs(pending: DataFrame, min_documents: int) -> DataFrame:
    """Merge runs across batch boundaries and return the pending occurrences to drop."""
    frequent_lines = (
        pending.groupBy("line")
        .agg(
            F.max("doc_id").alias("keeper"),
            count_distinct(struct("doc_id")).alias("holders"),
        )
        .filter(col("holders") >= min_documents)
    )
    is_canonical_doc = col("doc_id").eqNullSafe(col("keeper"))
    return join_lookup(
        pending, frequent_lines, ["line"], "left_semi", also=~is_canonical_doc
    )
