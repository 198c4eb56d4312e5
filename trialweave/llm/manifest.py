"""A Merkle manifest: a single root digest for a dataset, and a short inclusion proof for each row.

Each partition's rows, sorted by key, are the leaves of a Merkle tree, and the partition roots are
the leaves of a top-level tree. A tree is stored in tiers of blocks. A block is an aligned subtree
of fixed height in van Emde Boas layout, and the block roots of one tier are the leaves of the next.
A partition of any size is therefore built by many tasks, each holding only a few blocks.

Proofs are propagated down the tiers per block and expanded to individual rows only in the last
step, so neither row-level proofs nor text are ever shuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    lower,
    octet_length,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    unhex,
)
from pyspark.sql.types import StructType

from trialweave.functions.base import ColumnOrName, as_column
from trialweave.llm.veb_layout import Subtree, to_digest_matrix
from trialweave.operators.joins import join_lookup
from trialweave.operators.ordering import (
    add_row_numbers,
    add_running_aggregates,
    running_sum_before,
)
from trialweave.workspace import materialize, new_scratch_path, store, temporary_steps

MAX_BLOCK_LEAVES = 2**16

_PROOFS_PER_BATCH = 1024

_BLOCK_KEYS = ["partition", "block"]
_TIER_SCHEMA = (
    "partition string, block long, height long, width long, nodes binary, root binary"
)
_SUBROOTS_SCHEMA = "partition string, subroot string, position long"
_SUMMARY_SCHEMA = "root string, arity int, block_height int, tiers int, top_tiers int"
_PROOF_SCHEMA = "array<struct<before: string, after: string>>"


def leaf_digest(fields: Sequence[ColumnOrName]) -> Column:
    """Return the hex SHA-256 of the fields, each encoded as ``<UTF-8 length>:<text>`` or ``-`` if null."""
    texts = (as_column(field).cast("string") for field in fields)
    prefixed = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return sha2(concat(*[coalesce(field, lit("-")) for field in prefixed]), 256)


def proof_digest(proof: ColumnOrName = "proof") -> Column:
    """Return the hex SHA-256 of all sibling digests in a proof, level by level and left to right."""
    levels = transform(as_column(proof), lambda step: concat(step.before, step.after))
    return sha2(concat_ws("", levels), 256)


def verify_proofs(proofs_df: DataFrame, leaf: ColumnOrName = "leaf") -> DataFrame:
    """Recompute the root from ``leaf`` and ``proof`` as ``folded_root`` and compare it to ``root``.

    The result is added as ``verified``, which is false if the leaf, proof or root is null.
    """

    def hash_parent(node: Column, step: Column) -> Column:
        return sha2(concat(step.before, node, step.after), 256)

    folded_df = proofs_df.withColumn(
        "folded_root", aggregate("proof", as_column(leaf), hash_parent)
    )
    matches = col("folded_root") == col("root")
    return folded_df.withColumn("verified", coalesce(matches, lit(False)))


def build_manifest(
    rows: DataFrame,
    fields: Sequence[ColumnOrName],
    *,
    key: ColumnOrName,
    partition: ColumnOrName,
    note: ColumnOrName | None = None,
    location: str | None = None,
    arity: int = 8,
    block_height: int = 4,
) -> "Manifest":
    """Write a manifest of the rows' ``fields`` to the new directory ``location`` and return it.

    Each row's leaf is its :func:`leaf_digest`. At each level, every group of ``arity`` consecutive
    nodes (the last group may be smaller) is replaced by the SHA-256 of their hex digests, until one
    node remains. Partitions are sorted as strings, by UTF-8 bytes. ``note`` is an optional small
    value stored with each entry; it is not hashed. ``block_height`` does not affect any digest.

    Null partitions and keys sort first. Ties on the key are broken by leaf digest, and each
    duplicate row gets its own leaf. Text of any length is hashed in full by the task that reads it,
    and an empty string hashes differently from null. Empty input produces no entries and no root.
    Other columns are ignored, regardless of their names.
    """
    if arity < 2 or block_height < 1 or arity**block_height > MAX_BLOCK_LEAVES:
        raise ValueError(f"A block must have between 2 and {MAX_BLOCK_LEAVES} leaves.")
    spark = rows.sparkSession
    layout = _TreeLayout(arity, block_height)
    location = location or new_scratch_path(spark, "manifest")
    leaves = rows.select(
        as_column(key).alias("key"),
        as_column(partition).cast("string").alias("partition"),
        unhex(leaf_digest(fields)).alias("leaf"),
        *([] if note is None else [as_column(note).alias("note")]),
        # Salt the sort key so that a heavily duplicated row can be sorted by several tasks.
        spark_partition_id().alias("split"),
    )
    with temporary_steps(spark):
        leaves, sort_cols = materialize(leaves), leaves.drop("partition").columns
        indexed = add_running_aggregates(
            leaves, ["partition"], sort_cols, position=running_sum_before(lit(1))
        )
        entries = store(indexed.drop("split"), f"{location}/entries")
        tiers = layout.grow(entries, f"{location}/tiers")

        roots = tiers[-1].select("partition", _to_hex("root").alias("subroot"))
        subroots = store(
            add_row_numbers(roots, ["partition"], "position"), f"{location}/subroots"
        )
        leaf_cols = {"partition": lit(""), "leaf": unhex("subroot")}
        top_tiers = layout.grow(
            subroots.withColumns(leaf_cols), f"{location}/top_tiers"
        )

    metadata_cols = map(lit, (arity, block_height, len(tiers), len(top_tiers)))
    summary = top_tiers[-1].agg(F.max(_to_hex("root")), *metadata_cols)
    store(
        summary.toDF(*StructType.fromDDL(_SUMMARY_SCHEMA).names), f"{location}/summary"
    )
    return Manifest(spark, location)


class Manifest:
    """Reader for a manifest that :func:`build_manifest` wrote to ``location``. ``root`` is in hex."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark, self._location = spark, location
        self._summary = self._read("summary", _SUMMARY_SCHEMA).first()
        self._shape = _TreeLayout(self._summary.arity, self._summary.block_height)
        self.root: str | None = self._summary.root

    def entries(self) -> DataFrame:
        """Return each row's ``key``, ``partition``, ``leaf``, ``position`` and optional ``note``."""
        return self._entries().withColumn("leaf", _to_hex("leaf"))

    def subroots(self) -> DataFrame:
        """Return each ``partition`` and its ``subroot``. Two datasets differ only where these do."""
        return self._read("subroots", _SUBROOTS_SCHEMA).drop("position")

    def prove(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the entries with their ``subroot``, ``proof`` and ``root``, for :func:`verify_proofs`.

        ``keys`` is a single-column DataFrame selecting the rows to prove (default: all). A proof
        has one step per level, holding the sibling digests ``before`` and ``after`` the row's node.
        Only blocks on the paths from the selected rows to the root are shuffled and decoded.
        """
        entries = self._entries()
        tiers = self._tiers("tiers")
        if keys is not None:
            keys = keys.toDF("key").select(
                col("key").cast(entries.schema["key"].dataType)
            )
            entries = materialize(
                join_lookup(entries, keys, ["key"], "left_semi", match_nulls=True)
            )
            tiers = list(self._shape.blocks_above(tiers, entries))
        subroots = self._read("subroots", _SUBROOTS_SCHEMA).select(
            lit("").alias("partition"), "position", col("partition").alias("name")
        )
        top_tiers = self._tiers("top_tiers")
        root = top_tiers[-1].select(
            "partition", _to_hex("root"), array().cast(_PROOF_SCHEMA)
        )
        subroot_proofs = self._shape.prove(top_tiers, subroots, root)
        subroot_proofs = subroot_proofs.select(col("name").alias("partition"), "proof")
        roots = join_lookup(
            self.subroots(), subroot_proofs, ["partition"], "inner", match_nulls=True
        )
        proofs_df = self._shape.prove(tiers, entries, roots)
        hex_cols = {"leaf": _to_hex("leaf"), "root": lit(self.root).cast("string")}
        return proofs_df.withColumns(hex_cols)

    def _entries(self) -> DataFrame:
        return self._spark.read.parquet(f"{self._location}/entries")

    def _tiers(self, name: str) -> list[DataFrame]:
        return [
            self._read(f"{name}/{tier_idx}", _TIER_SCHEMA)
            for tier_idx in range(self._summary[name])
        ]

    def _read(self, name: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(f"{self._location}/{name}")


@dataclass(frozen=True)
class _TreeLayout:
    """Defines how each ``partition``'s Merkle tree is split into blocks."""

    arity: int
    block_height: int

    @property
    def block_leaves(self) -> int:
        return self.arity**self.block_height

    def grow(self, leaves: DataFrame, location: str) -> list[DataFrame]:
        """Write tiers bottom-up from ``leaf`` and ``position`` until each tree's top tier is one block."""
        tiers = []
        for tier_idx in count():
            sorted_leaves = sort_array(collect_list(struct("position", "leaf")))["leaf"]
            blocks = leaves.groupBy("partition", self._block()).agg(
                sorted_leaves.alias("leaves")
            )
            tiers.append(
                store(
                    blocks.mapInArrow(self._build, _TIER_SCHEMA),
                    f"{location}/{tier_idx}",
                )
            )
            if tiers[-1].filter(col("block") > 0).isEmpty():
                return tiers
            leaves = (
                tiers[-1]
                .select(*_BLOCK_KEYS, "root")
                .toDF("partition", "position", "leaf")
            )

    def blocks_above(
        self, tiers: Sequence[DataFrame], leaves: DataFrame
    ) -> Iterator[DataFrame]:
        """Yield each tier filtered to the blocks containing any of ``leaves`` or their ancestors."""
        for blocks in tiers:
            block_keys = leaves.select("partition", self._block()).distinct()
            yield join_lookup(
                blocks, block_keys, _BLOCK_KEYS, "left_semi", match_nulls=True
            )
            leaves = block_keys.withColumnRenamed("block", "position")

    def prove(
        self, tiers: Sequence[DataFrame], leaves: DataFrame, roots: DataFrame
    ) -> DataFrame:
        """Add ``subroot`` and ``proof`` to ``leaves``, given each tree's root and its proof."""
        blocks, *upper_tiers = tiers
        if upper_tiers:
            block_roots = blocks.select("partition", col("block").alias("position"))
            block_proofs = self.prove(
                upper_tiers, block_roots, roots
            ).withColumnRenamed("position", "block")
        else:
            block_proofs = roots.toDF("partition", "subroot", "proof")
            block_proofs = block_proofs.withColumn("block", lit(0).cast("long"))
        requested_leaves = collect_list(struct(*leaves.columns)).alias("asked")
        requests = leaves.groupBy("partition", self._block()).agg(requested_leaves)
        # Force sort-merge joins: both lookups are far larger than Spark estimates and must not be broadcast.
        for lookup in (blocks.drop("root"), block_proofs):
            requests = join_lookup(
                requests, lookup.hint("merge"), _BLOCK_KEYS, "inner", match_nulls=True
            )
        proof_fields = StructType.fromDDL(f"subroot string, proof {_PROOF_SCHEMA}")
        return requests.mapInArrow(
            self._answer, StructType([*leaves.schema, *proof_fields])
        )

    def _block(self) -> Column:
        return call_function("div", col("position"), lit(self.block_leaves)).alias(
            "block"
        )

    def _height(self, block: int, width: int) -> int:
        """Return a block's height. A partial first block is the whole tree, so use the minimum height."""
        valid_heights = (height for height in count() if self.arity**height >= width)
        return self.block_height if block else next(valid_heights)

    def _build(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            leaves = block["leaves"].flatten().to_numpy(zero_copy_only=False)
            height = self._height(block["block"][0].as_py(), len(leaves))
            tree = Subtree.build(self.arity, height, b"".join(leaves))
            tree_cols = {
                "height": [height],
                "width": [tree.width],
                "nodes": [tree.nodes.tobytes()],
                "root": [tree.root],
            }
            yield pa.record_batch(
                {name: block[name] for name in _BLOCK_KEYS} | tree_cols
            )

    def _answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_struct_array()):
            height, width, nodes = (
                block[name].as_py() for name in ("height", "width", "nodes")
            )
            tree = Subtree(self.arity, height, width, to_digest_matrix(nodes))
            requests = pa.RecordBatch.from_struct_array(block["asked"].values)
            for start in range(0, len(requests), _PROOFS_PER_BATCH):
                chunk = requests[start : start + _PROOFS_PER_BATCH]
                leaf_indices = chunk["position"].to_numpy() % self.block_leaves
                chunk = chunk.append_column(
                    "subroot", pa.repeat(block["subroot"], len(chunk))
                )
                yield chunk.append_column(
                    "proof", tree.proofs(leaf_indices, block["proof"].values)
                )


def _to_hex(digest: str) -> Column:
    return lower(F.hex(digest))
