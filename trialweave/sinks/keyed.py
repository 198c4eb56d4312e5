"""A merge-on-read table on plain Parquet, with one row per key and incremental upserts.

The table is range-partitioned by key. An upsert appends a layer (a directory of changed rows) to
each affected range, and reads merge the layers. A range with too many layers is compacted. Old
layers that are larger than all newer ones combined are skipped, so small writes do not repeatedly
rewrite a large snapshot. Oversized ranges are split. Unaffected ranges are never opened.

A small index lists the layers of each range. It is written last as the commit, so partially written
versions are never visible, and retries never overwrite each other. Only one writer may run at once.
"""

import json
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, field
from itertools import chain, count, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    explode,
    lit,
    lpad,
    make_valid_utf8,
    sequence,
)
from pyspark.sql.types import IntegralType, StructType, TimestampType

from trialweave import folders
from trialweave.functions.base import as_column, quoted
from trialweave.operators.ranges import (
    compute_range_bounds,
    text_range_index,
    sample_keys,
)
from trialweave.operators.ranking import latest_per_key
from trialweave.operators.reshape import union_tables
from trialweave.operators.sizing import sorting_tasks, repartition_for_sorting
from trialweave.session import session_settings
from trialweave.sinks.retention import (
    Retention,
    claim,
    register_owned_subfolders,
    list_owned_folders,
    remove_owned_folders,
)

# Target range size. A range is split once it exceeds twice this size.
RANGE_BYTES = 64 * 1024 * 1024

# Beyond this many ranges, the target size grows instead, which keeps the index small.
_MAX_PIECES = 2048

# Write tasks sort their rows by range, which takes over ten times the rows' shuffle size in memory.
_RANGE_WRITE_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}

_LAYER_KINDS = ("changes", "snapshots")


@dataclass
class _Range:
    """A key range from ``start`` up to the next range's start, with each layer's size in bytes."""

    start: str
    layers: dict[str, int] = field(default_factory=dict)

    @property
    def size(self) -> int:
        return sum(self.layers.values())

    def divide(self, max_retained: int) -> tuple["_Range", "_Range"]:
        """Split the layers into those to retain and those to compact.

        Up to ``max_retained`` of the oldest layers are retained, as long as each is larger than all
        newer layers combined.
        """
        retained = _Range(self.start)
        to_compact = _Range(self.start, dict(self.layers))
        for layer, size in islice(self.layers.items(), max_retained):
            if 2 * size <= to_compact.size:
                break
            retained.layers[layer] = to_compact.layers.pop(layer)
        return retained, to_compact


class KeyedTable:
    """A table at ``location``, range-partitioned by ``keys`` in the given order.

    The first key should be the one that writes cluster on, such as the study or a timestamp. An
    incoming row replaces the existing row with the same key, unless the existing row has greater
    values in the ``order`` columns. If ``retention`` is set, each upsert deletes the directories
    that this application wrote and that no retained version references.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        keys: Sequence[str],
        order: Sequence[str] = (),
        max_change_sets: int = 16,
        retention: Retention | None = None,
    ):
        self._spark = spark
        self._location = location.rstrip("/")
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._keys = keys
        self._order = [*order, "version_number"]
        self._max_change_sets = max_change_sets
        self._retention = retention
        self._index = RangeIndex(spark, self._location)

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Upsert ``rows`` into the previous version and commit the result as ``version``.

        ``rows`` must be unique by key. Versions start at 1, and the latest version may be retried.
        """
        ranges = self._index.read(version - 1)
        updated = self._write(rows, ranges, "changes", version)

        target = max(RANGE_BYTES, sum(r.size for r in ranges) // _MAX_PIECES)
        pending = [
            r
            for r in updated
            if r.size > 2 * target or len(r.layers) > self._max_change_sets
        ]
        if pending:
            max_retained = (
                0 if r.size > 2 * target else self._max_change_sets // 2
                for r in pending
            )
            retained, to_compact = zip(*map(_Range.divide, pending, max_retained))
            splits = map(
                _Range, self._cuts([r for r in pending if r.size > 2 * target], target)
            )
            ranges_by_start = {r.start: r for r in (*ranges, *retained, *splits)}
            ranges = [ranges_by_start[start] for start in sorted(ranges_by_start)]
            self._write(self._overlay(to_compact), ranges, "snapshots", version)

        if self._retention:
            claim(self._spark, f"{self._location}/index/version_number={version}")
        self._index.write(ranges, version)
        if self._retention:
            expired = self._index.expired(
                self._retention, list_owned_folders(self._location)
            )
            remove_owned_folders(self._spark, expired)

    def read(
        self, through: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of version ``through``, or the latest version by default.

        ``near`` holds the key columns, or a prefix of them, and prunes the scan to the ranges that
        may contain its values. All rows of those ranges are returned, including non-matching ones.
        """
        return self._overlay(self._ranges(through, near))

    def read_layers(
        self, through: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but skip the deduplication shuffle, so superseded rows may appear."""
        return self._scan(self._ranges(through, near)).drop("version_number")

    def _ranges(self, through: int | None, near: DataFrame | None) -> list[_Range]:
        ranges = self._index.read(through)
        if near is None or len(ranges) == 1:
            return ranges
        prefix_len = next(
            (i for i, key in enumerate(self._keys) if key not in near.columns), None
        )
        if prefix_len == 0:
            raise ValueError(
                f"Ranges cannot be chosen without the first key, {self._keys[0]}."
            )
        prefix = self._key_text(self._keys[:prefix_len])
        bounds = (
            _get_range_index(b, ranges) for b in (prefix, concat(prefix, lit("\2")))
        )
        range_ids = near.select(explode(sequence(*bounds))).distinct()
        return [ranges[range_id] for (range_id,) in range_ids.collect()]

    def _key_text(self, keys: Sequence[str]) -> Column:
        """Encode the key columns as one string that preserves key locality for any data type."""

        def encode_key(key: str) -> Column:
            if isinstance(self._schema[key].dataType, (IntegralType, TimestampType)):
                return lpad(as_column(key).cast("long").cast("string"), 20, "0")
            return make_valid_utf8(as_column(key).cast("string"))

        return concat_ws("\1", *[coalesce(encode_key(key), lit("")) for key in keys])

    def _scan(self, ranges: Sequence[_Range]) -> DataFrame:
        scans = []
        for kind in _LAYER_KINDS:
            layers = (
                layer for r in ranges for layer in r.layers if layer.startswith(kind)
            )
            if paths := [f"{self._location}/{layer}" for layer in layers]:
                reader = self._spark.read.option("basePath", f"{self._location}/{kind}")
                scans.append(reader.load(paths, "parquet", self._schema))
        if not scans:
            empty_df = self._spark.createDataFrame([], self._schema).limit(0)
            return empty_df.withColumn("version_number", lit(0))
        return union_tables(*scans).select(
            *map(quoted, self._schema.names), "version_number"
        )

    def _overlay(self, ranges: Sequence[_Range]) -> DataFrame:
        df = self._scan(ranges)
        if any(len(r.layers) > 1 for r in ranges):
            # Keys are unique within a layer, so this shuffle has no key skew.
            df = repartition_for_sorting(df, self._keys, sorting_tasks(df))
            df = latest_per_key(df, self._keys, self._order)
        return df.drop("version_number")

    def _cuts(self, large: Sequence[_Range], target_bytes: int) -> Iterator[str]:
        """Yield boundary keys that split the ``large`` ranges into about ``target_bytes`` each."""
        if not large:
            return
        n_splits = sum(r.size // target_bytes for r in large)
        sample_df = sample_keys(self._scan(large), self._key_text(self._keys), n_splits)
        sorted_keys = sorted(sample_df.toArrow()["key"].to_pylist())
        offsets = [bisect_left(sorted_keys, r.start) for r in large]
        for r, start, end in zip(large, offsets, [*offsets[1:], None]):
            yield from compute_range_bounds(
                sorted_keys[start:end], r.size // target_bytes
            )

    def _write(
        self, rows: DataFrame, ranges: Sequence[_Range], kind: str, version: int
    ) -> list[_Range]:
        """Append ``rows`` to their ranges as a new layer and return the updated ranges in order."""
        attempts = (
            f"{kind}/version_number={version}/attempt={attempt}" for attempt in count(1)
        )
        attempt_dir = _find_unused_name(self._spark, self._location, attempts)
        output_path = f"{self._location}/{attempt_dir}"
        if self._retention:
            claim(self._spark, output_path.rpartition("/")[0])
            claim(self._spark, output_path)
        rows = rows.withColumn(
            "key_range", _get_range_index(self._key_text(self._keys), ranges)
        )
        settings = {}
        if len(ranges) > 1:
            rows = rows.hint("rebalance", "key_range")
            settings = _RANGE_WRITE_SETTINGS
        with session_settings(rows.sparkSession, settings):
            rows.write.partitionBy("key_range").parquet(output_path)

        sizes = {}
        for path, file in folders.find(
            self._spark, output_path, "key_range=*/part-*"
        ).items():
            partition_dir = path.partition("/")[0]
            sizes[partition_dir] = sizes.get(partition_dir, 0) + file.size
        if self._retention:
            register_owned_subfolders(output_path, sizes)
        range_ids = sorted(
            int(partition_dir.partition("=")[2]) for partition_dir in sizes
        )
        for i in range_ids:
            ranges[i].layers[f"{attempt_dir}/key_range={i}"] = sizes[f"key_range={i}"]
        return [ranges[i] for i in range_ids]


class RangeIndex:
    """Manifest of the directories that make up each version of the keyed table at ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location.rstrip("/")

    def completed_at(self) -> dict[int, float]:
        """Map each committed version to its commit time in seconds."""
        files = folders.find(
            self._spark, self._location, "index/version_number=*/*.json"
        )
        paths_by_mtime = sorted(files, key=lambda path: files[path].modified)
        return {_parse_version(path): files[path].modified for path in paths_by_mtime}

    def read(self, version: int | None = None) -> list[_Range]:
        """Return the ranges of ``version`` (default: latest). Version 0 is the empty table."""
        version = max(self.completed_at(), default=0) if version is None else version
        if not version:
            return [_Range("")]
        version_dir = f"{self._location}/index/version_number={version}"
        if not (attempts := folders.find(self._spark, version_dir, "*.json")):
            raise FileNotFoundError(
                f"{self._location} has no version {version}, or no longer"
            )
        entries = json.loads(
            folders.read_text(self._spark, f"{version_dir}/{max(attempts)}")
        )
        return [_Range(**entry) for entry in entries]

    def write(self, ranges: Sequence[_Range], version: int) -> None:
        """Commit ``version`` by atomically writing its ranges to the index."""
        attempts = (
            f"index/version_number={version}/{attempt:06}.json" for attempt in count(1)
        )
        index_file = _find_unused_name(self._spark, self._location, attempts)
        payload = json.dumps([asdict(r) for r in ranges])
        folders.write_text_atomic(
            self._spark, f"{self._location}/{index_file}", payload
        )

    def expired(
        self, retention: Retention, candidates: Iterable[str] | None = None
    ) -> list[str]:
        """List the directories that no retained version references.

        If given, only the relative paths in ``candidates`` are considered.
        """
        oldest = retention.oldest_kept(self.completed_at())
        layers = [layer for r in self.read(oldest) for layer in r.layers]
        in_use = {
            layer.rsplit("/", levels_up)[0]
            for layer in layers
            for levels_up in range(3)
        }
        in_use.add(f"index/version_number={oldest}")
        if candidates is None:
            suffixes = ("", "/attempt=*", "/attempt=*/key_range=*")
            patterns = (
                f"{{changes,snapshots,index}}/version_number=*{s}" for s in suffixes
            )
            matches = (
                folders.find(self._spark, self._location, pattern)
                for pattern in patterns
            )
            candidates = chain.from_iterable(matches)
        unreferenced = {
            p for p in candidates if _parse_version(p) <= oldest and p not in in_use
        }
        return sorted(f"{self._location}/{path}" for path in unreferenced)


def _get_range_index(text: Column, ranges: Sequence[_Range]) -> Column:
    return text_range_index(text, [r.start for r in ranges[1:]])


def _parse_version(path: str) -> int:
    return int(re.search(r"version_number=(\d+)", path)[1])


def _find_unused_name(spark: SparkSession, location: str, names: Iterable[str]) -> str:
    return next(
        name for name in names if not folders.exists(spark, f"{location}/{name}")
    )
