"""Mix sources to target weights, in blocks with a fixed number of tokens.

Each source's documents are shuffled, concatenated and split into blocks. Every output shard samples
how many of its slots go to each source. A source's n-th slot overall takes the n-th block of a
pseudorandom permutation, which is computed on demand rather than stored and differs in each epoch.
A block is therefore reused only after all others have been used, and shards are independent.

Tokens are delimited by ASCII whitespace. Planning uses only token counts; the text is read again
only to produce the output.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import floor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    exists,
    explode,
    greatest,
    inline,
    least,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from trialweave.functions.base import quoted
from trialweave.llm.expressions import let, unique_column_name, words
from trialweave.llm.identity import deduplicate_by_key, row_key
from trialweave.operators.joins import join_lookup
from trialweave.operators.ordering import add_running_aggregates, running_sum_before
from trialweave.operators.sizing import collect_if_small
from trialweave.workspace import materialize

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]

# Capped because every task holds the full list of sources as part of its configuration.
MAX_SOURCES = 1_000_000

# Each task handles one shard, or several consecutive shards if there are more than this many.
_MAX_TASKS = 200_000

_SLOT_COLUMNS = ["shard", "slot", "source_number", "epoch", "block", "filled"]


@dataclass(frozen=True)
class MixPlan:
    """The plan for a weighted mix of sources.

    ``layout`` has one row per input row, with its ``offset`` within its source. ``spans`` has one
    row per document span in an output block: the block's ``shard``, ``slot`` and ``epoch``, and the
    span's ``start`` within the document and ``length``, both in tokens.
    """

    documents: DataFrame
    layout: DataFrame
    spans: DataFrame
    n_shards: int

    def report(self) -> DataFrame:
        """Return each input row's ``size`` and tokens ``taken``, with its source's size and ``target``.

        ``placements`` lists the ``shard``, ``slot``, ``start`` and ``length`` of each span sampled
        from the row.
        """
        join_keys = ["source_number", "offset", "size"]
        placements = sort_array(
            collect_list(struct("shard", "slot", "start", "length"))
        )
        usage = self.spans.groupBy(*join_keys).agg(
            F.sum("length").alias("taken"), placements.alias("placements")
        )
        return (
            join_lookup(self.layout, usage, join_keys)
            .fillna(0, "taken")
            .withColumn("placements", coalesce("placements", array()))
            .select(
                "doc_id",
                "size",
                "source_size",
                "target",
                "taken",
                "source",
                "placements",
            )
        )

    def blocks(self) -> DataFrame:
        """Return the blocks in order, as ``shard``, ``slot``, ``source``, ``tokens`` and ``doc_ids``."""
        documents = self.documents.select("doc_id", "source", "text")
        spans = self.spans.select("key", "offset", "shard", "slot", "start", "length")
        joined, doc_spans = self._with_pieces(documents, spans)

        # Shuffle tokens as a single string, which is a third of the size of an array.
        parts = inline(
            let(words("text"), lambda tokens: _slice_tokens(doc_spans, tokens, " "))
        )
        sorted_parts = sort_array(collect_list(struct("offset", "doc_id", "text")))
        tokens = split(concat_ws(" ", sorted_parts.text), " ")
        return (
            self._by_shard(joined.select("doc_id", "source", parts), col("shard"))
            .groupBy(
                "shard", "slot", "source", self._task_of(col("shard")).alias("task")
            )
            .agg(tokens.alias("tokens"), sorted_parts.doc_id.alias("doc_ids"))
            .drop("task")
            .sortWithinPartitions("shard", "slot")
        )

    def passages(self, place: str | None = None) -> DataFrame:
        """Return the mix with the input columns, partitioned by shard and sorted by slot.

        A document whose blocks were all sampled in an epoch appears unchanged, once for that epoch,
        in the slot of its first block. Otherwise each sampled span becomes a row with only that
        span as its ``text``. ``place`` names an extra column for each row's ``shard`` and ``slot``.
        """
        sorted_spans = sort_array(
            collect_list(struct("start", "length", "shard", "slot"))
        )
        spans_by_epoch = self.spans.groupBy("key", "offset", "size", "epoch").agg(
            sorted_spans.alias("parts"), F.sum("length").alias("taken")
        )
        whole_doc = array(col("parts")[0].withField("length", lit(None).cast("long")))
        parts = when(col("taken") == col("size"), whole_doc).otherwise(col("parts"))
        sampled_spans = spans_by_epoch.select("key", "offset", inline(parts))
        joined, doc_spans = self._with_pieces(self.documents, sampled_spans)

        is_partial = exists(doc_spans, lambda span: span["length"].isNotNull())
        spaced_tokens = when(is_partial, regexp_extract_all("text", lit(r"\S+\s*"), 0))
        part_col = unique_column_name(joined, "part")
        columns = [*map(quoted, self.documents.columns)]
        part = col(part_col)
        slices = let(spaced_tokens, lambda tokens: _slice_tokens(doc_spans, tokens, ""))
        passages = (
            joined.withColumn(part_col, explode(slices))
            .withColumn("text", coalesce(part.text, "text"))
            .select(*columns, part.dropFields("text").alias(part_col))
        )
        ordered = self._by_shard(passages, part.shard).sortWithinPartitions(part_col)
        if place is not None:
            ordered = ordered.withColumn(place, part.dropFields("offset"))
        return ordered.drop(part_col)

    @property
    def _n_tasks(self) -> int:
        return min(max(self.n_shards, 1), _MAX_TASKS)

    def _task_of(self, shard: Column) -> Column:
        return F.floor(shard * self._n_tasks / max(self.n_shards, 1)).cast("int")

    def _by_shard(self, df: DataFrame, shard: Column) -> DataFrame:
        return df.repartitionById(self._n_tasks, self._task_of(shard))

    def _with_pieces(
        self, documents: DataFrame, spans: DataFrame
    ) -> tuple[DataFrame, Column]:
        """Inner-join documents to their ``spans``; return the result and its span array column.

        Duplicate rows share a key but not an offset, so each array covers only one document.
        """
        key_col = unique_column_name(documents, "key")
        spans_col = unique_column_name(documents, "pieces")
        fields = [name for name in spans.columns if name != "key"]
        grouped = spans.groupBy("key", "offset").agg(collect_list(struct(*fields)))
        deduped = deduplicate_by_key(
            documents.withColumn(key_col, _document_key()),
            key_col,
            self.layout.select("key"),
        )
        return join_lookup(
            deduped, grouped.drop("offset").toDF(key_col, spans_col), [key_col], "inner"
        ), col(spans_col)


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_epochs: int = 2,
    block_tokens: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix ``share`` times the size of ``documents`` (``doc_id``, ``source``, ``text``).

    ``weights`` is either a mapping from source to weight (0 if missing) or a function that takes
    the sources in code point order, null last, and returns their weights. Each source contributes
    its target (see :func:`allocate_by_weight`) to the nearest token, so its last block in each
    epoch may be partial. No token is sampled more than ``max_epochs`` times. The mix is
    deterministic for a given input and seed, regardless of partitioning.

    Null sources and ids are treated as ordinary values. Null or empty text has size 0 and is never
    sampled; long text spans multiple blocks. Duplicate rows count as separate documents. Empty
    input produces an empty mix. Other columns pass through, regardless of their names.
    """
    spark = documents.sparkSession
    size = F.size(words("text")).cast("long")
    source = col("source").cast("string")
    doc_sizes = materialize(
        documents.select(
            "doc_id", source, _document_key().alias("key"), size.alias("size")
        )
    )

    names, sizes = _collect_source_sizes(doc_sizes)
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = allocate_by_weight(
        Fraction(share) * sum(sizes), source_weights, [max_epochs * n for n in sizes]
    )
    columns = {
        "source": pa.array(names, pa.string()),
        "source_number": np.arange(len(names)),
        "source_size": np.array(sizes, np.int64),
        "target": np.array(targets, float),
    }
    sources = spark.createDataFrame(pa.table(columns))

    sort_cols = [xxhash64(lit(seed), "key"), "key"]
    layout = add_running_aggregates(
        doc_sizes, ["source"], sort_cols, offset=running_sum_before("size")
    )
    same_source = layout["source"].eqNullSafe(sources["source"])
    layout = materialize(
        layout.join(broadcast(sources), same_source).drop(sources["source"])
    )

    rounded_targets = np.array(
        [floor(target + Fraction(1, 2)) for target in targets], np.int64
    )
    schedule = BlockSchedule(
        columns["source_size"], rounded_targets, block_tokens, shard_blocks, seed
    )
    slot_schema = ", ".join(f"{name} long" for name in _SLOT_COLUMNS)
    slots = spark.range(schedule.n_shards).mapInArrow(schedule.fill, slot_schema)
    return MixPlan(
        documents, layout, _build_spans(layout, slots, block_tokens), schedule.n_shards
    )


def allocate_by_weight(
    total: Fraction, weights: Sequence[float], limits: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a limit to the remaining entries."""
    if any(weight < 0 for weight in weights):
        raise ValueError("Weights must not be negative.")
    weights = [Fraction(weight) for weight in weights]
    targets = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    nonzero_indices = (index for index, weight in enumerate(weights) if weight)
    for index in sorted(
        nonzero_indices, key=lambda index: limits[index] / weights[index]
    ):
        targets[index] = min(
            total * weights[index] / remaining_weight, Fraction(limits[index])
        )
        total -= targets[index]
        remaining_weight -= weights[index]
    return targets


@dataclass(frozen=True)
class BlockSchedule:
    """Assigns blocks to slots, given each source's token count (``sizes``) and target (``goals``)."""

    sizes: np.ndarray
    goals: np.ndarray
    block_tokens: int
    shard_blocks: int
    seed: int

    @property
    def n_blocks(self) -> np.ndarray:
        return -(-self.sizes // self.block_tokens)

    @property
    def quotas(self) -> np.ndarray:
        """The number of slots that each source fills."""
        epochs, remainder = np.divmod(self.goals, np.maximum(self.sizes, 1))
        return epochs * self.n_blocks + -(-remainder // self.block_tokens)

    @property
    def n_shards(self) -> int:
        return int(-(-self.quotas.sum() // self.shard_blocks))

    def draw(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each source's slot count in all preceding shards and in this shard.

        Bisects the shard range down to this shard, at each step sampling the first half's slots
        from those of the whole range. All shards in a range reproduce the same sample.
        """
        low, high, counts = 0, self.n_shards, self.quotas
        offsets = np.zeros_like(counts)
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            first_half = _capped_multinomial(
                rng, (middle - low) * self.shard_blocks, counts
            )
            if shard < middle:
                high, counts = middle, first_half
            else:
                low = middle
                offsets = offsets + first_half
                counts = counts - first_half
        return offsets, counts

    def fill(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the slots for each shard id; ``filled`` is the number of tokens used from the block."""
        for shard in (
            shard_id for batch in batches for shard_id in batch[0].to_pylist()
        ):
            offsets, counts = self.draw(shard)
            source = np.repeat(np.arange(len(counts)), counts)
            ordinal = (offsets + counts - np.cumsum(counts))[source] + np.arange(
                len(source)
            )
            epoch, index = np.divmod(ordinal, self.n_blocks[source])
            size = self.sizes[source]
            consumed = index * self.block_tokens
            remaining = np.minimum(self.goals[source] - epoch * size, size) - consumed

            # Keep each source's partial block last, so token counts can be derived from slot counts.
            block = index.copy()
            is_full = index < size // self.block_tokens
            keys = _splitmix64(
                _splitmix64(source + (self.seed << 32)) + epoch.astype(np.uint64)
            )
            block[is_full] = permute(
                index[is_full], size[is_full] // self.block_tokens, keys[is_full]
            )

            slot = np.random.default_rng([self.seed, shard]).permutation(len(source))
            filled = np.minimum(remaining, self.block_tokens)
            columns = [np.full_like(slot, shard), slot, source, epoch, block, filled]
            yield pa.record_batch(columns, _SLOT_COLUMNS)


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map each ``index`` through the pseudorandom permutation of ``range(size)`` selected by ``key``.

    Uses a Feistel network over the next power of four, cycle walking until the value is in range.
    """
    half_bits = ((np.frexp(size)[1] + 1) // 2).astype(np.uint64)
    result = index.astype(np.uint64)
    pending = np.arange(len(index))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = result[pending] >> bits
        right = result[pending] & mask
        for round_idx in np.arange(4, dtype=np.uint64):
            left, right = right, left ^ (
                _splitmix64(_splitmix64(key[pending] + round_idx) ^ right) & mask
            )
        result[pending] = (left << bits) | right
        pending = pending[result[pending].astype(np.int64) >= size[pending]]
    return result.astype(np.int64)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each value with SplitMix64."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _capped_multinomial(
    rng: np.random.Generator, n: int, capacity: np.ndarray
) -> np.ndarray:
    """Draw ``n`` samples in proportion to ``capacity``, resampling any beyond a source's capacity."""
    counts = np.zeros_like(capacity)
    while shortfall := n - counts.sum():
        available = capacity - counts
        counts += np.minimum(
            rng.multinomial(shortfall, available / available.sum()), available
        )
    return counts


def _document_key() -> Column:
    return row_key(col("doc_id"), xxhash64(col("source").isNull(), "source", "text"))


def _collect_source_sizes(doc_sizes: DataFrame) -> tuple[list[str | None], list[int]]:
    totals = collect_if_small(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("size")), MAX_SOURCES
    )
    if totals is None:
        raise ValueError(
            f"Cannot weigh more than {MAX_SOURCES} sources; group them first."
        )
    totals = totals.sort_by("source")
    return totals["source"].to_pylist(), totals["size"].to_pylist()


def _build_spans(layout: DataFrame, slots: DataFrame, block_tokens: int) -> DataFrame:
    """Split documents at block boundaries and join the resulting spans to slots by block index."""
    offset = col("offset")
    end = col("offset") + col("size")
    first_block, last_block = (
        call_function("div", pos, lit(block_tokens)) for pos in (offset, end - 1)
    )
    block_start = col("block") * block_tokens
    start = greatest(offset, block_start)
    stop = least(end, block_start + col("filled"))
    return (
        layout.filter(col("size") > 0)
        .withColumn("block", explode(sequence(first_block, last_block)))
        # Spark estimates the size of slots from the shard list and would broadcast it however large.
        .join(slots.hint("merge"), ["source_number", "block"])
        .filter(stop > start)
        .select(
            *["shard", "slot", "epoch", "source_number", "key", "offset", "size"],
            (start - offset).alias("start"),
            (stop - start).alias("length"),
        )
    )


def _slice_tokens(spans: Column, tokens: Column, separator: str) -> Column:
    """Return each span's position in the mix and its tokens as ``text`` (null if its length is null)."""

    def slice_span(span: Column) -> Column:
        span_tokens = F.slice(
            tokens, (span.start + 1).cast("int"), span["length"].cast("int")
        )
        position_fields = (
            span[name].alias(name) for name in ("shard", "slot", "offset")
        )
        return struct(
            *position_fields, array_join(span_tokens, separator).alias("text")
        )

    return transform(spans, slice_span)
