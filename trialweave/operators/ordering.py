"""Row numbers and running aggregates that never move a whole table or group into one task.

A window function sorts each group in a single task. Here the rows are range-partitioned into
roughly equal partitions, regardless of group boundaries. Each partition is processed independently
and then combined with the aggregate of the preceding partitions.

Rows that tie on all sort columns stay in one partition, so end the sort order with a unique column.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from trialweave.functions.base import ColumnOrName, as_column, quoted
from trialweave.workspace import materialize

# monotonically_increasing_id() stores the row counter in this many low bits, below the partition ID.
_COUNTER_BITS = 33


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding rows of a group.

    ``fold`` aggregates ``value`` over a range of rows and also merges those partial aggregates.
    ``finish`` computes the result from the partial aggregates of the preceding partitions and of
    the current partition, either of which is null if it covers no rows.
    """

    value: Column
    fold: Callable[[Column], Column]
    finish: Callable[[Column, Column], Column]


def running_sum_before(value: ColumnOrName, start: int = 0) -> RunningAggregate:
    """Build an aggregate for ``start`` plus the sum of the preceding rows' values."""
    return RunningAggregate(
        as_column(value), F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b) + start
    )


def row_number_in_group() -> RunningAggregate:
    """Build an aggregate for the 1-based row number within a group."""
    return running_sum_before(lit(1), start=1)


def running_max_before(value: ColumnOrName) -> RunningAggregate:
    """Build an aggregate for the maximum of the preceding rows' values."""
    return RunningAggregate(as_column(value), F.max, greatest)


def last_non_null_before(value: ColumnOrName) -> RunningAggregate:
    """Build an aggregate for the last preceding non-null value. Pass a struct to lag by one row."""
    value = as_column(value)
    indexed_value = when(
        value.isNotNull(), struct("_piece", "_place", value.alias("value"))
    )
    return RunningAggregate(indexed_value, F.max, lambda a, b: greatest(a, b)["value"])


def add_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers in the given sort order, beginning at ``start``."""
    sorted_df = _sort_into_partitions(df, order_by)
    return sorted_df.withColumn(output_col, _global_row_offset(sorted_df) + start).drop(
        "_piece", "_place"
    )


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *,
    table_index: str | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate, computed within each group in the given sort order.

    Null is treated as a regular key value. ``table_index`` names an extra column with a 0-based
    row index across all groups, sorted by ``keys`` and then ``order_by``.
    """
    sorted_df = _sort_into_partitions(df, [*keys, *order_by])
    preceding_rows = _preceding_window(["_piece", *keys], "_place")
    output_cols = [
        agg.finish(
            col("_carried")[name], agg.fold(agg.value).over(preceding_rows)
        ).alias(name)
        for name, agg in aggregates.items()
    ]
    if table_index is not None:
        output_cols.insert(0, _global_row_offset(sorted_df).alias(table_index))
    keyed_df = sorted_df.withColumn("_group", struct(*keys))
    return (
        keyed_df.repartitionById(len(sorted_df.inputFiles()), "_piece")
        .join(
            broadcast(_partition_carry_over(keyed_df, aggregates)),
            ["_piece", "_group"],
            "left",
        )
        .select(*map(quoted, df.columns), *output_cols)
    )


def _preceding_window(partition_by: Sequence[str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _partition_carry_over(
    sorted_df: DataFrame, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Compute, per group and partition, the group's aggregates over the preceding partitions.

    Only a partition's first group can start in an earlier partition, so the result has at most two
    rows per partition.
    """
    first_groups = sorted_df.filter((col("_piece") > 0) & (col("_place") == 0)).select(
        "_group"
    )
    preceding_partitions = _preceding_window(["_group"], "_piece")
    partial_aggs = [agg.fold(agg.value).alias(name) for name, agg in aggregates.items()]
    carry_over = [
        agg.fold(col(name)).over(preceding_partitions).alias(name)
        for name, agg in aggregates.items()
    ]
    return (
        sorted_df.join(broadcast(first_groups), "_group", "left_semi")
        .groupBy("_group", "_piece")
        .agg(*partial_aggs)
        .select("_group", "_piece", struct(*carry_over).alias("_carried"))
    )


def _sort_into_partitions(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort, then add each row's partition ID (``_piece``) and offset within it (``_place``).

    Spark resamples the partition boundaries on every sort, so the result is materialized.
    """
    indexed_df = df.orderBy(*order_by).withColumn(
        "_place", monotonically_increasing_id()
    )
    row_id = col("_place")
    partition_id = shiftright(row_id, _COUNTER_BITS).cast("int")
    return materialize(
        indexed_df.withColumns(
            {"_piece": partition_id, "_place": row_id % 2**_COUNTER_BITS}
        )
    )


def _global_row_offset(sorted_df: DataFrame) -> Column:
    """Return each row's 0-based index in the sort order. Collects one count per shuffle partition."""
    sizes = dict(sorted_df.groupBy("_piece").count().collect())
    offsets = accumulate(
        (sizes.get(partition, 0) for partition in range(max(sizes, default=0))),
        initial=0,
    )
    partition_offsets = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    return get(partition_offsets, "_piece") + col("_place")
