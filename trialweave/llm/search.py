"""Exact top-k search by inner product, with the three-phase uniform threshold method.

The method is that of Cao and Wang, "Efficient top-k query calculation in distributed networks"
(2004). The dimensions are split round-robin into m slices, so a score is the sum of m partial
scores. Queries and candidates are packed into blocks, and each task scores tiles: one slice of a
query block against the same slice of a candidate block.

1. Every tile returns its top candidates for each query, and these lists are merged per slice. The
   k-th best full score among the listed candidates is a lower bound (cutoff) for the true top k.
2. The cutoffs are sent to all tiles. A sum reaches the cutoff only if one of its m terms reaches
   cutoff / m, so the tiles report just those partial scores. Every unreported score is below that
   threshold, which gives upper bounds that prune further candidates.
3. The missing partial scores of the remaining candidates are fetched, and the sums are ranked.

Inner products have no natural zero, which calls for two refinements. Phase 1 computes the full
scores of its entries instead of treating missing terms as zero. Phase 2 measures each slice's
scores relative to the lowest score in that slice's list; otherwise a whole cluster of similar
vectors would pass the threshold in the slice where the cluster happens to score higher.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    bit_count,
    bit_get,
    bit_or,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    expr,
    get,
    greatest,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    zeroifnull,
)

from trialweave.llm.vectors import (
    NARROW_LIMIT,
    WIDE_SCORE_TYPE,
    InnerProducts,
    to_matrix,
    assign_block,
    join_tiles,
    deduplicate_vectors,
    pack,
    unpack_arrays,
    wide_scores,
)
from trialweave.operators.joins import join_lookup
from trialweave.workspace import materialize

_PAIR = ["query_id", "vec_id"]
_ENTRY = [*_PAIR, "slice", "score"]

# Entries kept in each slice's merged list per requested result. More only tighten the cutoff.
_LIST_FACTOR = 12

# Number of scores a task holds in memory per batch.
_SCORES_PER_STEP = 2**21


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    n_slices: int = 2,
    query_block: int = 512,
    candidate_block: int = 65_536,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id``, ``score``.

    Both inputs have an integer ``vec_id`` and a ``vector`` of integers; other columns are ignored.
    A query never matches its own id. Ties go to the smaller id, and a query with fewer than ``k``
    candidates returns them all. Neither input is collected to the driver, and either may be empty.
    The block sizes are upper limits and do not affect the result.

    Rows with a null id or vector are dropped. Duplicate ids are deduplicated, keeping the greatest
    vector. Shorter vectors are padded with zeros.

    Every score that fits in a long is exact. A score that overflows is returned as null but ranked
    by its true value, capped at 10**30. Vectors that could produce such scores are not split into
    slices, so a partial score cannot overflow when the sum is in range.
    """
    if k < 1 or not 1 <= n_slices <= 64:
        raise ValueError("k must be positive, and n_slices between 1 and 64.")
    queries = materialize(deduplicate_vectors(queries))
    # Only the first k of identical vectors can be returned; keep k + 1 as one may be the query.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    candidates = deduplicate_vectors(candidates).withColumn("place", duplicate_rank)
    candidates = materialize(candidates.filter(col("place") <= k + 1).drop("place"))
    (n_queries, query_norm), (n_candidates, candidate_norm) = map(
        _count_and_max_norm, (queries, candidates)
    )
    is_wide = 2 * query_norm * candidate_norm >= NARROW_LIMIT
    n_slices = 1 if is_wide else n_slices
    # Use enough candidate blocks to fill the merged lists, unless the blocks would be tiny.
    n_blocks = (
        max(n_candidates // candidate_block, min(n_candidates // 1000, _LIST_FACTOR))
        + 1
    )
    grid = _TileGrid(
        _Blocks.pack(queries, n_queries // query_block + 1, n_slices),
        _Blocks.pack(candidates, n_blocks, n_slices),
        n_slices,
        is_wide,
    )

    top_per_slice = materialize(
        _rank_top_k(grid.scan(partial(_Tile.best, k=k)), _LIST_FACTOR * k, "slice")
    )
    top_k = materialize(
        _rank_top_k(grid.complete(_sum_partial_scores(top_per_slice)), k)
    )

    thresholds = materialize(
        _compute_thresholds(top_per_slice, _compute_cutoffs(top_k, k), n_slices)
    )
    partial_sums = materialize(
        _sum_partial_scores(grid.scan(_Tile.reaching, grid.by_query_block(thresholds)))
    )
    is_complete = bit_count("slices") == n_slices
    full_scores = partial_sums.filter(is_complete).select(*_PAIR, "score")
    top_k = materialize(
        _rank_top_k(top_k.drop("rank").union(full_scores).distinct(), k)
    )

    sorted_thresholds = sort_array(collect_list(struct("slice", "to_beat")))
    query_thresholds = thresholds.groupBy("query_id").agg(
        sorted_thresholds.to_beat.alias("sent")
    )
    upper_bound = aggregate(
        grid.lacking(), "score", lambda acc, i: acc + get("sent", i) - 1
    )
    bounds = query_thresholds.join(_compute_cutoffs(top_k, k), "query_id")
    unpruned = join_lookup(
        partial_sums.filter(~is_complete), bounds, ["query_id"], "inner"
    ).filter(upper_bound >= col("cutoff"))
    resolved = grid.complete(materialize(unpruned.select(*partial_sums.columns)))
    result = _rank_top_k(top_k.drop("rank").union(resolved).distinct(), k)
    return result.select(
        "query_id", "rank", "vec_id", col("score").try_cast("long").alias("score")
    )


def _count_and_max_norm(vectors: DataFrame) -> tuple[int, float]:
    """Return the number of vectors and an upper bound on their L2 norms."""
    abs_extrema = (
        F.abs(func("vector").cast("double")) for func in (array_min, array_max)
    )
    return vectors.agg(
        F.count("*"), zeroifnull(F.max(greatest(*abs_extrema) * sqrt(size("vector"))))
    ).first()


def _sum_partial_scores(entries: DataFrame) -> DataFrame:
    """Sum the partial scores of each pair, with a ``slices`` bitmask of the slices included."""
    slice_mask = bit_or(expr("shiftleft(1L, int(slice))"))
    return entries.groupBy(*_PAIR).agg(
        F.sum("score").alias("score"), slice_mask.alias("slices")
    )


def _rank_top_k(scores: DataFrame, k: int, *within: str) -> DataFrame:
    window = Window.partitionBy("query_id", *within).orderBy(desc("score"), "vec_id")
    return scores.withColumn("rank", row_number().over(window)).filter(col("rank") <= k)


def _compute_cutoffs(top_k: DataFrame, k: int) -> DataFrame:
    """Return the score (``cutoff``) and id (``holder``) of each query's k-th result.

    A query with fewer than ``k`` results gets no row, as all its candidates are already scored.
    """
    kth_result = top_k.filter(col("rank") == k)
    return kth_result.select("query_id", "score", "vec_id").toDF(
        "query_id", "cutoff", "holder"
    )


def _compute_thresholds(
    top_per_slice: DataFrame, cutoffs: DataFrame, n_slices: int
) -> DataFrame:
    """Compute the partial score needed ``to_tie`` or ``to_beat`` the cutoff, per query and slice.

    The threshold is the slice's ``level`` (the lowest score in its list) plus an equal share of
    the gap between the cutoff and the sum of all levels.
    """
    levels = top_per_slice.groupBy("query_id", "slice").agg(
        F.min("score").alias("level")
    )
    level_sum = F.sum(col("level").cast(WIDE_SCORE_TYPE)).over(
        Window.partitionBy("query_id")
    )
    score_type = top_per_slice.schema["score"].dataType
    tie_threshold, beat_threshold = (
        (col("level") + ceil((col("cutoff") + margin - level_sum) / n_slices)).cast(
            score_type
        )
        for margin in (0, 1)
    )
    return levels.join(cutoffs, "query_id").select(
        "slice",
        "query_id",
        "holder",
        tie_threshold.alias("to_tie"),
        beat_threshold.alias("to_beat"),
    )


@dataclass(frozen=True)
class _Blocks:
    """Vectors hash-partitioned by id into ``count`` blocks, with one row per block and slice."""

    rows: DataFrame
    count: int

    @classmethod
    def pack(cls, vectors: DataFrame, count: int, n_slices: int) -> "_Blocks":
        def pack_block(block: pa.Table) -> pa.Table:
            block = block.sort_by("vec_id")
            ids = block["vec_id"].to_numpy()
            matrix = to_matrix(block["vector"].combine_chunks())
            packed = [
                pack(ids, matrix[:, offset::n_slices]) for offset in range(n_slices)
            ]
            block_ids = [block["block"][0].as_py()] * n_slices
            return pa.table(
                {"block": block_ids, "slice": range(n_slices), "packed": packed}
            )

        grouped = vectors.withColumn("block", assign_block("vec_id", count)).groupBy(
            "block"
        )
        rows = grouped.applyInArrow(pack_block, "block long, slice long, packed binary")
        return cls(materialize(rows), count)


class _Tile:
    """One slice of a query block and a candidate block, with an optional ``message`` payload.

    ``best``, ``reaching`` and ``requested`` each yield batches of query indices, candidate indices
    and partial scores.
    """

    def __init__(self, row: pa.StructScalar):
        self.query_ids, queries = unpack_arrays(row["queries"])
        self.vec_ids, vectors = unpack_arrays(row["candidates"])
        self.products = InnerProducts(queries, vectors)
        self.message = row.get("message")

    def best(self, k: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each query's top ``k`` partial scores, breaking ties by the smaller id."""
        for query_idx, scores in self._score_rows(np.arange(len(self.query_ids))):
            row_idx = np.arange(len(query_idx))
            for _ in range(min(k, len(self.vec_ids))):
                candidate_idx = scores.argmax(axis=1)
                yield query_idx, candidate_idx, scores[row_idx, candidate_idx]
                scores[row_idx, candidate_idx] = self.products.below_all

    def reaching(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the partial scores that meet their threshold.

        A tie qualifies only if the candidate's id is smaller than that of the k-th result.
        """
        query_ids, cutoff_ids, tie_thresholds, beat_thresholds = self._message()
        query_idx = np.searchsorted(self.query_ids, query_ids)
        for batch_idx, scores in self._score_rows(query_idx):
            row_idx, candidate_idx = np.nonzero(
                scores >= tie_thresholds[batch_idx, None]
            )
            score = scores[row_idx, candidate_idx]
            message_idx = batch_idx[row_idx]
            keep = (score >= beat_thresholds[message_idx]) | (
                self.vec_ids[candidate_idx] < cutoff_ids[message_idx]
            )
            yield query_idx[message_idx[keep]], candidate_idx[keep], score[keep]

    def requested(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the partial scores of the pairs listed in the message."""
        query_ids, vec_ids = self._message()
        for batch_idx in _batch_indices(len(query_ids), self.products.width):
            query_idx = np.searchsorted(self.query_ids, query_ids[batch_idx])
            candidate_idx = np.searchsorted(self.vec_ids, vec_ids[batch_idx])
            yield query_idx, candidate_idx, self.products.pairs(
                query_idx, candidate_idx
            )

    def _message(self) -> list[np.ndarray]:
        """Unpack the message into two id arrays followed by any score arrays."""
        fields = self.message.values.flatten()
        return [
            *(ids.to_numpy() for ids in fields[:2]),
            *map(self.products.comparable, fields[2:]),
        ]

    def _score_rows(
        self, query_idx: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of indices into ``query_idx`` with their scores against all candidates."""
        for batch_idx in _batch_indices(len(query_idx), len(self.vec_ids)):
            scores = self.products.all_pairs(query_idx[batch_idx])
            ids = self.query_ids[query_idx[batch_idx]]
            self_idx = np.searchsorted(self.vec_ids, ids) % len(self.vec_ids)
            has_self_match = self.vec_ids[self_idx] == ids
            scores[has_self_match, self_idx[has_self_match]] = self.products.below_all
            yield batch_idx, scores


def _batch_indices(count: int, values_per_row: int) -> Iterator[np.ndarray]:
    batch_size = max(_SCORES_PER_STEP // max(values_per_row, 1), 1)
    return (
        np.arange(start, min(start + batch_size, count))
        for start in range(0, count, batch_size)
    )


@dataclass(frozen=True)
class _TileGrid:
    """The tiles of a search, one per query block, candidate block and slice."""

    queries: _Blocks
    candidates: _Blocks
    n_slices: int
    is_wide: bool

    def scan(
        self,
        score_tile: Callable[[_Tile], Iterator[tuple]],
        messages: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``score_tile`` to every tile, or only to those that match ``messages`` if given."""
        to_score_array = wide_scores if self.is_wide else pa.array

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_struct_array()):
                tile = _Tile(row)
                for query_idx, candidate_idx, score in score_tile(tile):
                    pair = tile.query_ids[query_idx], tile.vec_ids[candidate_idx]
                    columns = [
                        *pair,
                        np.full(len(score), row["slice"].as_py()),
                        to_score_array(score),
                    ]
                    yield pa.record_batch(columns, _ENTRY).filter(
                        score != tile.products.below_all
                    )

        tiles = self.queries.rows.toDF("query_block", "slice", "queries")
        if messages is not None:
            tiles = tiles.join(
                messages, [c for c in tiles.columns if c in messages.columns]
            )
        if "block" not in tiles.columns:
            block_ids = sequence(lit(0).cast("long"), lit(self.candidates.count - 1))
            tiles = tiles.withColumn("block", explode(block_ids))
        candidates = self.candidates.rows.withColumnRenamed("packed", "candidates")
        join_key = col("block") * self.n_slices + col("slice")
        tiles = join_tiles(
            tiles.withColumn("block", join_key),
            candidates.withColumn("block", join_key).drop("slice"),
            self.queries.count,
            self.candidates.count * self.n_slices,
        )
        score_type = WIDE_SCORE_TYPE if self.is_wide else "long"
        return tiles.mapInArrow(
            scan_partition,
            f"query_id long, vec_id long, slice long, score {score_type}",
        )

    def by_query_block(self, rows: DataFrame) -> DataFrame:
        """Group per-query rows into one message per query block and ``slice``."""
        block = assign_block("query_id", self.queries.count).alias("query_block")
        message = collect_list(struct(*rows.drop("slice").columns))
        return rows.groupBy(block, "slice").agg(message.alias("message"))

    def lacking(self) -> Column:
        """Return the indices of the slices missing from a row's ``slices`` bitmask."""
        return F.filter(
            lit(list(range(self.n_slices))), lambda i: bit_get("slices", i) == 0
        )

    def complete(self, partial_sums: DataFrame) -> DataFrame:
        """Compute each pair's full score by fetching and adding its missing partial scores."""
        requests = (
            partial_sums.withColumn(
                "slice", explode(self.lacking().cast("array<long>"))
            )
            .groupBy(
                assign_block("query_id", self.queries.count).alias("query_block"),
                assign_block("vec_id", self.candidates.count).alias("block"),
                "slice",
            )
            .agg(collect_list(struct(*_PAIR)).alias("message"))
        )
        terms = (
            self.scan(_Tile.requested, requests)
            .drop("slice")
            .union(partial_sums.drop("slices"))
        )
        return terms.groupBy(*_PAIR).agg(F.sum("score").alias("score"))
