"""Distributed file listing and reading on the executors.

Spark's built-in file sources centralize listing, skip empty and hidden files, and read entire
files. Auditing a file share requires every file but only the first bytes of each, which this
module supports.

A location is either an absolute path on a share mounted on all executors, or a URI supported by
``pyarrow.fs``.
"""

import hashlib
import io
import os
import stat
import sys
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, explode, lit
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from trialweave.operators.reshape import union_tables
from trialweave.workspace import materialize

# Pickle this module by value so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LISTING_SCHEMA = (
    "root string, file_path string, size_bytes bigint, modified_at timestamp_ntz"
)
_LISTING_ARROW_TYPES = (pa.string(), pa.string(), pa.int64(), pa.timestamp("us"))
_LISTING_BATCH_SIZE = 10_000
_READ_BYTES_PER_BATCH = 4 * 1024 * 1024
_VALUES_PER_BATCH = 10_000

# Maps exceptions raised while reading a file to ``read_error`` codes.
_READ_ERROR_CODES = {
    FileNotFoundError: "gone",
    PermissionError: "forbidden",
    UnicodeError: "not_utf8",
}


def crawl(
    spark: SparkSession,
    roots: str | Sequence[str],
    *,
    max_depth: int | None = None,
    missing_ok: bool = False,
    paths_per_visit: int = 500,
) -> DataFrame:
    """Recursively list all files under ``roots``, including empty and hidden ones, without opening any.

    Returns ``root``, the relative ``file_path``, ``size_bytes``, ``modified_at`` in UTC, and the
    full ``location``. ``max_depth=1`` lists only the files directly in a root. Directory symlinks
    are not followed, and a missing root is an error unless ``missing_ok`` is set.

    A task visits up to ``paths_per_visit`` paths under each input path and returns the rest, which
    are repartitioned for the next pass. This keeps all executors busy on a skewed directory tree.
    For URI locations, the listing includes sizes and modification times, so only directories need
    further requests.
    """
    roots = [roots] if isinstance(roots, str) else roots
    distinct_roots = lit(sorted({root.rstrip("/") for root in roots})).cast(
        "array<string>"
    )
    pending_df = spark.range(1, numPartitions=1).select(
        explode(distinct_roots).alias("root"), lit("").alias("file_path")
    )
    options = {
        "max_depth": max_depth,
        "budget": paths_per_visit,
        "missing_ok": missing_ok,
    }
    crawl_partition = partial(_crawl_batches, **options)
    num_partitions = spark.sparkContext.defaultParallelism
    if len(roots) > 1:
        pending_df = pending_df.repartition(min(len(roots), num_partitions))
    file_dfs = []
    while True:
        listing_df = materialize(
            pending_df.mapInArrow(crawl_partition, _LISTING_SCHEMA)
        )
        file_dfs.append(listing_df.where(col("size_bytes").isNotNull()))
        pending_df = listing_df.where(col("size_bytes").isNull()).select(
            "root", "file_path"
        )
        if pending_df.isEmpty():
            return union_tables(*file_dfs).withColumn(
                "location", concat_ws("/", "root", "file_path")
            )
        pending_df = pending_df.repartition(num_partitions, "root", "file_path")


def read_texts(files_df: DataFrame, location_col: str, output_col: str) -> DataFrame:
    """Add each file's UTF-8 text as ``output_col``, along with a ``read_error`` column."""
    return flat_map_files(
        files_df,
        location_col,
        pa.field(output_col, pa.string()),
        lambda f: [f.read().decode()],
    )


def read_digests(files_df: DataFrame, location_col: str, output_col: str) -> DataFrame:
    """Add each file's SHA-256 hex digest as ``output_col``, along with a ``read_error`` column."""
    return flat_map_files(
        files_df, location_col, pa.field(output_col, pa.string()), _compute_sha256
    )


def flat_map_files(
    files_df: DataFrame,
    location_col: str,
    output_field: pa.Field,
    read_fn: Callable[..., Iterable],
    arg_cols: Sequence[str] = (),
) -> DataFrame:
    """Open the file in each row's ``location_col`` and emit one row per value from ``read_fn``.

    ``read_fn`` is called with the open file followed by the row's ``arg_cols`` values. Rows for the
    same file with different argument values may be processed by different tasks.

    A missing, permission-denied or undecodable file produces a row with a null value and a
    ``read_error`` code. Any other error, such as a network failure, fails the task so that Spark
    retries it.
    """
    added_schema = pa.schema([output_field, pa.field("read_error", pa.string())])

    def read_file(
        storage: _Storage, path: str, *args
    ) -> Iterator[tuple[object, str | None, int]]:
        """Yield ``(value, error code, estimated size in bytes)`` for each value or read error."""
        try:
            with storage.open(path) as file:
                yield from (
                    (value, None, _estimate_size_bytes(value))
                    for value in read_fn(file, *args)
                )
        except tuple(_READ_ERROR_CODES) as error:
            yield None, next(
                code
                for error_type, code in _READ_ERROR_CODES.items()
                if isinstance(error, error_type)
            ), 0

    def build_output_batch(
        batch: pa.RecordBatch, results: list[tuple]
    ) -> pa.RecordBatch:
        row_indices, *columns = zip(*results)
        arrays = [
            pa.array(values, field.type) for values, field in zip(columns, added_schema)
        ]
        names = batch.schema.names + added_schema.names
        return pa.record_batch(batch.take(list(row_indices)).columns + arrays, names)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage = _Storage()
        for batch in batches:
            results, buffered_bytes = [], 0
            requests = zip(
                *(batch[name].to_pylist() for name in (location_col, *arg_cols))
            )
            for row_index, request in enumerate(requests):
                for value, error, size in read_file(storage, *request):
                    results.append((row_index, value, error))
                    buffered_bytes += size
                    if (
                        buffered_bytes > _READ_BYTES_PER_BATCH
                        or len(results) == _VALUES_PER_BATCH
                    ):
                        yield build_output_batch(batch, results)
                        results, buffered_bytes = [], 0
            if results:
                yield build_output_batch(batch, results)

    # Repartition explicitly: the size of a listing does not reflect the cost of reading its files.
    num_partitions = files_df.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = files_df.repartition(num_partitions, location_col, *arg_cols)
    return repartitioned_df.mapInArrow(
        read_batches, StructType([*files_df.schema, *from_arrow_schema(added_schema)])
    )


def rename_each(renames_df: DataFrame) -> DataFrame:
    """Rename files on the executors from (old, new) location pairs and return the failed pairs.

    Renames are idempotent: a retried task treats files that are already renamed as successful.
    """

    def rename_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage = _Storage()
        for batch in batches:
            pairs = zip(*(column.to_pylist() for column in batch.columns))
            yield batch.filter([not storage.rename(*pair) for pair in pairs])

    return materialize(
        renames_df.toDF("old", "new").mapInArrow(
            rename_batches, "old string, new string"
        )
    )


def _estimate_size_bytes(value: object) -> int:
    if isinstance(value, (list, tuple)):
        return sum(map(_estimate_size_bytes, value))
    return len(value) if isinstance(value, (str, bytes)) else 8


def _compute_sha256(file: BinaryIO) -> Iterator[str]:
    digest = hashlib.sha256()
    while block := file.read(_READ_BYTES_PER_BATCH):
        digest.update(block)
    yield digest.hexdigest()


def _crawl_batches(
    batches: Iterator[pa.RecordBatch], **options
) -> Iterator[pa.RecordBatch]:
    storage = _Storage()
    rows = (
        (start["root"], *entry)
        for batch in batches
        for start in batch.to_pylist()
        for entry in _walk_files(storage, start["root"], start["file_path"], **options)
    )
    while chunk := list(islice(rows, _LISTING_BATCH_SIZE)):
        columns = [
            pa.array(values, arrow_type)
            for values, arrow_type in zip(zip(*chunk), _LISTING_ARROW_TYPES)
        ]
        yield pa.record_batch(
            columns, names=["root", "file_path", "size_bytes", "modified_at"]
        )


def _walk_files(
    storage: "_Storage",
    root: str,
    start: str,
    max_depth: int | None,
    budget: int,
    missing_ok: bool,
) -> Iterator[tuple[str, int | None, int | None]]:
    """Yield ``(path, size, mtime)`` for each file at or under ``start``.

    Paths left unvisited once ``budget`` is exhausted are yielded as ``(path, None, None)``.
    """
    queue = deque([(start, None)])
    while queue:
        path, info = queue.popleft()
        info = info or storage.describe(f"{root}/{path}")
        if info.type == fs.FileType.File:
            yield path, info.size, info.mtime_ns // 1000
        elif info.type == fs.FileType.Directory:
            prefix = f"{path}/" if path else ""
            if max_depth is not None and prefix.count("/") >= max_depth:
                continue
            for name, child_info in storage.entries_in(f"{root}/{path}"):
                if child_info and child_info.is_file:
                    yield prefix + name, child_info.size, child_info.mtime_ns // 1000
                elif (budget := budget - 1) > 0:
                    queue.append((prefix + name, child_info))
                else:
                    yield prefix + name, None, None
        elif not path and not missing_ok:
            raise FileNotFoundError(f"There is no folder {root}")


class _Storage:
    """Filesystem adapter that uses ``os`` for mounted paths and ``pyarrow.fs`` for other locations."""

    def __init__(self) -> None:
        self._stores: dict[str, tuple[fs.FileSystem, str]] = {}

    def describe(self, location: str) -> fs.FileInfo:
        store, path = self._resolve(location)
        if store is not None:
            return store.get_file_info(path.rstrip("/"))
        try:
            stat_result = os.stat(path)
        except (FileNotFoundError, NotADirectoryError):
            return fs.FileInfo(path, fs.FileType.NotFound)
        if stat.S_ISREG(stat_result.st_mode):
            return fs.FileInfo(
                path,
                fs.FileType.File,
                size=stat_result.st_size,
                mtime_ns=stat_result.st_mtime_ns,
            )
        is_directory = stat.S_ISDIR(stat_result.st_mode) and not os.path.islink(path)
        return fs.FileInfo(
            path, fs.FileType.Directory if is_directory else fs.FileType.Unknown
        )

    def entries_in(self, location: str) -> Iterator[tuple[str, fs.FileInfo | None]]:
        """Yield each directory entry's name, with its ``FileInfo`` if the listing provides it."""
        store, path = self._resolve(location)
        if store is not None:
            listing = store.get_file_info(fs.FileSelector(path))
            yield from ((entry.base_name, entry) for entry in listing)
        else:
            with os.scandir(path) as entries:
                yield from ((entry.name, None) for entry in entries)

    def open(self, location: str) -> BinaryIO:
        store, path = self._resolve(location)
        return (
            open(path, "rb")
            if store is None
            else io.BufferedReader(store.open_input_file(path))
        )

    def rename(self, old_location: str, new_location: str) -> bool:
        try:
            (store, source), (_, target) = self._resolve(old_location), self._resolve(
                new_location
            )
            if not self.describe(new_location).is_file:
                (os.rename if store is None else store.move)(source, target)
        except (OSError, ValueError, NotImplementedError):
            return False
        return True

    def _resolve(self, location: str) -> tuple[fs.FileSystem | None, str]:
        if location.startswith(("/", "file:")):
            return None, location.removeprefix("file:")
        scheme, separator, remainder = location.partition("://")
        if not separator:
            raise ValueError(f"{location} is neither an absolute path nor a URI")
        authority, _, path = remainder.partition("/")
        uri = f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
        if uri not in self._stores:
            self._stores[uri] = fs.FileSystem.from_uri(uri)
        store, base_path = self._stores[uri]
        return store, f"{base_path.rstrip('/')}/{path}"
