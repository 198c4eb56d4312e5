"""Hard negative mining for contrastive training: find negatives that score close to positives.

Anchors are sorted by direction, split into blocks and clustered within each block. Each cluster
shares one candidate list, sorted by an angular bound, which its members scan together until the
bound proves their results final; see :mod:`trialweave.llm.shared_lists`. One search finds the
positives, and a second finds the negatives for all of them at once.

A full list would not fit in one task, so it is split into one segment per candidate block. Blocks
are processed in waves of increasing size, and each wave uses the scores found so far as lower
bounds. Later scans therefore terminate earlier and emit only results that improve on them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    row_number,
    sequence,
    struct,
)

from trialweave.llm import vectors
from trialweave.llm.shared_lists import (
    ScoreBands,
    VectorBlock,
    SharedLists,
    cluster_by_angle,
)
from trialweave.llm.vectors import (
    WIDE_LIMIT,
    WIDE_SCORE_TYPE,
    to_matrix,
    pack,
    unpack_arrays,
    wide_scores,
)
from trialweave.operators.ordering import add_row_numbers
from trialweave.workspace import IterationCheckpointer, materialize

# Each wave multiplies the cumulative number of scanned blocks by this factor.
WAVE_GROWTH = 16

# Candidates are distributed across all cores, unless blocks would have fewer rows than this.
_MIN_BLOCK = 2000

_DIRECTION_BITS = 48

_BAND = ["query_block", "anchor_id", "band_id"]
_FOUND = f"query_block long, anchor_id long, band_id long, vec_id long, score {WIDE_SCORE_TYPE}"


def mine_hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    *,
    n_positives: int = 5,
    n_negatives: int = 10,
    band: tuple[float, float] = (0.3, 0.9),
    cluster_size: int = 32,
    anchor_block: int = 1024,
    candidate_block: int = 65_536,
) -> DataFrame:
    """Return the hard negatives for each (anchor, positive) pair.

    Both inputs have an integer ``vec_id`` and ``label``, and a ``vector`` of integers. Candidates
    are scored by inner product with the anchor and ranked by descending score, then ascending id.
    An anchor's positives are the top ``n_positives`` other candidates with the same label. Each
    positive's negatives are the top ``n_negatives`` candidates with a different label whose scores
    lie within ``band`` times the positive's score, inclusive. A positive that scores below zero
    therefore has no negatives.

    The output columns are ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``,
    ``positive_score`` and ``negative_score``. Cluster and block sizes do not affect the result.

    Rows with a null id, label, vector or vector component are dropped. Duplicate ids are reduced
    to the row with the greatest vector, then label. Shorter vectors are zero-padded. Either input
    may be empty, and extra columns are ignored. A score that overflows a long is reported as null
    but ranked by its true value, capped at 10**30.
    """
    min_ratio, max_ratio = (
        Decimal(str(ratio)).quantize(Decimal("0.00001")) for ratio in band
    )
    if min(n_positives, n_negatives) < 1 or not 0 <= min_ratio <= max_ratio <= 1:
        raise ValueError(
            "The counts must be positive, and the band must lie between 0 and 1."
        )
    search = _Search.prepare(
        anchors, candidates, cluster_size, anchor_block, candidate_block
    )

    unbounded_bands = search.anchors.withColumns(
        {
            "band_id": col("anchor_id"),
            "low": _wide_score_literal(-WIDE_LIMIT),
            "high": _wide_score_literal(WIDE_LIMIT),
        }
    )
    positives = search.best(unbounded_bands, n_positives, same_label=True)
    score = col("score").cast("decimal(31, 0)")
    bands = positives.select(
        "query_block",
        "anchor_id",
        col("vec_id").alias("band_id"),
        _wide_score_literal(ceil(score * min_ratio)).alias("low"),
        _wide_score_literal(floor(score * max_ratio)).alias("high"),
        score.try_cast("long").alias("positive_score"),
    ).filter(col("low") <= col("high"))

    negatives = search.best(bands, n_negatives, same_label=False)
    return negatives.join(bands, _BAND).select(
        "anchor_id",
        col("band_id").alias("positive_id"),
        "rank",
        col("vec_id").alias("negative_id"),
        "positive_score",
        col("score").try_cast("long").alias("negative_score"),
    )


@dataclass(frozen=True)
class _Search:
    """Packed anchor and candidate blocks. ``anchors`` maps each anchor id to its block number."""

    anchors: DataFrame
    anchor_blocks: DataFrame
    n_anchor_blocks: int
    blocks: DataFrame
    n_blocks: int

    @classmethod
    def prepare(
        cls,
        anchors: DataFrame,
        candidates: DataFrame,
        cluster_size: int,
        anchor_block: int,
        candidate_block: int,
    ) -> "_Search":
        direction_code = arrow_udf(_random_projection_codes, "long")("vector")
        anchors = materialize(
            vectors.deduplicate_vectors(anchors, "label").withColumn(
                "code", direction_code
            )
        )
        n_anchor_blocks = max(-(-anchors.count() // anchor_block), 1)
        anchors = add_row_numbers(anchors, ["code", "vec_id"], "place")
        anchors = anchors.withColumn(
            "block", call_function("div", "place", lit(anchor_block))
        )

        n_candidates = candidates.count()
        n_cores = candidates.sparkSession.sparkContext.defaultParallelism
        n_blocks = max(
            -(-n_candidates // candidate_block),
            min(n_candidates // _MIN_BLOCK, n_cores),
            1,
        )
        candidates = vectors.deduplicate_vectors(candidates, "label")
        candidates = candidates.withColumn(
            "block", vectors.assign_block("vec_id", n_blocks)
        )
        return cls(
            anchors.select("block", "vec_id").toDF("query_block", "anchor_id"),
            _pack_blocks(anchors, cluster_size).toDF("query_block", "anchors"),
            n_anchor_blocks,
            _pack_blocks(candidates).toDF("block", "candidates"),
            n_blocks,
        )

    def best(self, bands: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return each band's ranked top ``k`` candidates scoring between ``low`` and ``high``."""
        search_fn = partial(_search_tiles, k=k, same_label=same_label)
        rank = row_number().over(
            Window.partitionBy(*_BAND).orderBy(desc("score"), "vec_id")
        )
        bands = bands.withColumn("holder", lit(np.iinfo(np.int64).max))
        checkpointer = IterationCheckpointer()
        top_k = None
        wave = range(0)
        while wave.stop < self.n_blocks:
            wave = range(wave.stop, min(max(wave.stop, 1) * WAVE_GROWTH, self.n_blocks))
            if top_k is None:
                matches = self._tiles(bands, wave).mapInArrow(search_fn, _FOUND)
            else:
                matches = self._tiles(
                    _raise_lower_bounds(bands, top_k, k), wave
                ).mapInArrow(search_fn, _FOUND)
                matches = matches.union(top_k.drop("rank"))
            top_k = checkpointer.store(
                matches.withColumn("rank", rank).filter(col("rank") <= k)
            )
        return top_k

    def _tiles(self, bands: DataFrame, wave: range) -> DataFrame:
        """Pair each anchor block and its bands with every candidate block in the wave."""
        band_list = collect_list(struct(*_BAND, "low", "high", "holder")).alias("bands")
        tiles = self.anchor_blocks.join(
            bands.groupBy("query_block").agg(band_list), "query_block"
        )
        tiles = tiles.withColumn(
            "block", explode(sequence(lit(wave[0]), lit(wave[-1])))
        )
        blocks = self.blocks.filter(col("block").between(wave[0], wave[-1]))
        return vectors.join_tiles(tiles, blocks, self.n_anchor_blocks, len(wave))


def _wide_score_literal(value: Column | int) -> Column:
    return lit(Decimal(value) if isinstance(value, int) else value).cast(
        WIDE_SCORE_TYPE
    )


def _raise_lower_bounds(bands: DataFrame, top_k: DataFrame, k: int) -> DataFrame:
    """Raise the lower bound of each band that already has ``k`` results to its k-th result."""
    kth_result = top_k.filter(col("rank") == k)
    return bands.join(kth_result, _BAND, "left").withColumns(
        {"low": coalesce("score", "low"), "holder": coalesce("vec_id", "holder")}
    )


def _random_projection_codes(lists: pa.Array) -> pa.Array:
    """Hash vectors with fixed random hyperplanes so that similar directions sort together."""
    matrix = to_matrix(lists)
    hyperplanes = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], _DIRECTION_BITS)
    )
    return pa.array((matrix @ hyperplanes > 0) @ (1 << np.arange(_DIRECTION_BITS)))


def _pack_blocks(rows: DataFrame, cluster_size: int | None = None) -> DataFrame:
    """Materialize one row per ``block`` with its ids, labels, vectors and optional clusters."""

    def pack_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("vec_id")
        matrix = to_matrix(block["vector"].combine_chunks())
        arrays = [block["vec_id"].to_numpy(), block["label"].to_numpy(), matrix]
        if cluster_size:
            arrays.append(cluster_by_angle(matrix, -(-len(block) // cluster_size)))
        return pa.table({"block": block["block"][:1], "packed": [pack(*arrays)]})

    return materialize(
        rows.groupBy("block").applyInArrow(pack_block, "block long, packed binary")
    )


def _search_tiles(
    batches: Iterator[pa.RecordBatch], k: int, same_label: bool
) -> Iterator[pa.RecordBatch]:
    for tile in (tile for batch in batches for tile in batch.to_struct_array()):
        *anchor_arrays, clusters = unpack_arrays(tile["anchors"])
        shared_lists = SharedLists(
            VectorBlock(*anchor_arrays),
            clusters,
            VectorBlock(*unpack_arrays(tile["candidates"])),
        )
        band_batch = pa.RecordBatch.from_struct_array(tile["bands"].values)
        bands = ScoreBands(
            np.searchsorted(
                shared_lists.anchors.ids, band_batch["anchor_id"].to_numpy()
            ),
            shared_lists.products.comparable(band_batch["low"]),
            shared_lists.products.comparable(band_batch["high"]),
            band_batch["holder"].to_numpy().copy(),
        )
        for band_indices, ids, scores in shared_lists.best(bands, k, same_label):
            matches = (
                band_batch.select(_BAND)
                .take(band_indices)
                .append_column("vec_id", pa.array(ids))
            )
            yield matches.append_column("score", wide_scores(scores))
