"""Input size estimation and size-based partitioning."""

from collections.abc import Sequence

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from trialweave.functions.base import quoted

# Target compressed bytes per parsing task, and the size of Spark's smallest file split.
_PARSED_BYTES_PER_TASK = 256 * 1024
_SPLIT_BYTES = 4 * 1024 * 1024

# Number of rows that a task can sort in a few hundred MB, even if they are wide.
SORTED_ROWS_PER_TASK = 200_000

# Inputs below this size are not worth a row count.
MIN_COUNTED_BYTES = _SPLIT_BYTES


def collect_if_small(rows: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect the rows as an Arrow table, or return ``None`` if there are more than ``max_rows``."""
    collected = rows.limit(max_rows + 1).toArrow()
    return collected if collected.num_rows <= max_rows else None


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the source tables of ``rows`` without running a Spark job."""
    return sum(
        int(relation.stats().sizeInBytes()) for relation in _leaf_relations(rows)
    )


def has_input_column(rows: DataFrame, column: str) -> bool:
    """Return whether any source table of ``rows`` has the given column."""
    return any(
        relation.schema().getFieldIndex(column).isDefined()
        for relation in _leaf_relations(rows)
    )


def is_plain_scan(rows: DataFrame) -> bool:
    """Return whether the plan only filters and projects one table, making it cheap to read twice."""
    node = rows._jdf.queryExecution().optimizedPlan()
    while node.nodeName() in ("Project", "Filter"):
        node = node.child()
    return node.children().isEmpty()


def repartition_for_parsing(rows: DataFrame, key: str, n_files: int = 1) -> DataFrame:
    """Repartition an input that is slow to parse but too small to give every core a split.

    The shuffle is skipped for large inputs, which already have enough partitions, and when
    ``n_files`` is high enough to give each task its own file.
    """
    if rows.isStreaming:
        return rows
    input_bytes = estimate_input_bytes(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(cores, input_bytes // _PARSED_BYTES_PER_TASK + 1)
    has_enough_splits = (
        n_tasks <= max(n_files, 1) or input_bytes >= cores * _SPLIT_BYTES
    )
    return rows if has_enough_splits else rows.repartition(n_tasks, key)


def sorting_tasks(rows: DataFrame, n_rows: int | None = None) -> int:
    """Return the number of tasks needed to sort ``rows`` in memory, counting them if not given.

    Spark sizes tasks by compressed bytes, but a row that takes ten bytes on disk takes hundreds
    in a sort.
    """
    if estimate_input_bytes(rows) < MIN_COUNTED_BYTES:
        return 1
    return (rows.count() if n_rows is None else n_rows) // SORTED_ROWS_PER_TASK + 1


def repartition_for_sorting(
    rows: DataFrame, keys: Sequence[str], n_tasks: int
) -> DataFrame:
    """Repartition by ``keys`` if ``n_tasks``, from :func:`sorting_tasks`, is greater than one.

    Aggregating strings or structs sorts whole input splits, and then whole shuffle partitions.
    After this, an aggregation by ``keys`` sorts only one task's rows and needs no further shuffle.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(max(n_tasks, cores), *map(quoted, keys))
        if n_tasks > 1
        else rows
    )


def _leaf_relations(rows: DataFrame) -> list[JavaObject]:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(index) for index in range(leaves.size())]
