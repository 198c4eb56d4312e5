"""Range partitioning with precomputed bounds.

Spark's built-in range partitioning evaluates its whole input an extra time to choose the bounds,
then discards them. Here the bounds come from a sample of the key alone and can be reused.
"""

import json
from collections.abc import Callable, Sequence
from itertools import takewhile
from operator import le, lt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    collect_list,
    explode,
    from_json,
    get,
    lit,
    rand,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from trialweave.functions.base import quoted
from trialweave.operators.columns import rename_columns

_SAMPLES_PER_RANGE = 50

# Spark would otherwise round timestamps to milliseconds.
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def sample_keys(df: DataFrame, key: Column, n_ranges: int) -> DataFrame:
    """Sample enough values into a ``key`` column to compute ``n_ranges`` balanced ranges."""
    return (
        df.select(key.alias("key"))
        .orderBy(rand(0))
        .limit(_SAMPLES_PER_RANGE * n_ranges)
    )


def compute_range_bounds(sample: Sequence, n_ranges: int) -> list:
    """Return the lower bound of every range except the first, given a sorted sample."""
    return [
        sample[len(sample) * index // n_ranges]
        for index in range(1, n_ranges)
        if sample
    ]


def text_range_index(key: Column, bounds: Sequence[str]) -> Column:
    """Return the range index of a string key: the number of ``bounds`` less than or equal to it."""
    return _search_range_index(
        key, from_json(lit(json.dumps(bounds)), "array<string>"), len(bounds)
    )


def deal_in_order(
    stored: DataFrame,
    order: Sequence[str],
    n_ranges: int,
    details: DataFrame | None = None,
) -> DataFrame:
    """Range-partition a materialized table by ``order``, reading only those columns for the bounds.

    ``details`` is keyed by a prefix of ``order`` and has some other columns of ``stored``. A row
    with matching details is emitted once per match, with the values from that match. The join runs
    within each range, so the repeated rows are never shuffled. Each key should have only a few
    detail rows.
    """
    join_keys = [] if details is None else detail_join_keys(details, order)
    if n_ranges == 1:
        return (
            stored
            if details is None
            else _fill_from_details(stored, details, join_keys)
        ).coalesce(1)
    sort_key = struct(*map(quoted, order))
    json_keys = transform(
        sort_array(collect_list("key")), lambda key: to_json(key, _JSON_OPTIONS)
    )
    json_bounds = compute_range_bounds(
        sample_keys(stored, sort_key, n_ranges).agg(json_keys).first()[0], n_ranges
    )

    def get_range_index(columns: Sequence[str], compare: Callable = le) -> Column:
        bounds_type = ArrayType(stored.select(*map(quoted, columns)).schema)
        bounds = sort_array(
            from_json(lit(f"[{','.join(json_bounds)}]"), bounds_type, _JSON_OPTIONS)
        )
        return _search_range_index(
            struct(*map(quoted, columns)), bounds, len(json_bounds), compare
        )

    def partition_by_range(df: DataFrame, range_index: Column) -> DataFrame:
        return df.withColumn("_range", range_index).repartitionById(n_ranges, "_range")

    partitioned = partition_by_range(stored, get_range_index(order))
    if details is not None:
        # The rows of one key may span several ranges, so replicate its details to each of them.
        spanned = explode(
            sequence(get_range_index(join_keys, lt), get_range_index(join_keys))
        )
        partitioned = _fill_from_details(
            partitioned,
            partition_by_range(details, spanned).hint("merge"),
            ["_range", *join_keys],
        )
    return partitioned.drop("_range")


def detail_join_keys(details: DataFrame, order: Sequence[str]) -> list[str]:
    """Return the columns on which :func:`deal_in_order` joins ``details``."""
    return list(takewhile(lambda name: name in details.columns, order))


def _fill_from_details(
    df: DataFrame, details: DataFrame, keys: Sequence[str]
) -> DataFrame:
    aliases = {name: f"_detail_{name}" for name in details.columns if name not in keys}
    joined = df.join(rename_columns(details, aliases), list(keys), "left")
    filled = {
        name: coalesce(quoted(aliases[name]), quoted(name)).alias(name)
        for name in aliases
    }
    return joined.select(*[filled.get(name, quoted(name)) for name in df.columns])


def _search_range_index(
    key: Column, bounds: Column, n_bounds: int, compare: Callable = le
) -> Column:
    """Binary search ``bounds``. The key is wrapped in an array so it is evaluated only once."""
    if not n_bounds:
        return lit(0)
    steps = lit([2**power for power in reversed(range(n_bounds.bit_length()))])

    def search(value: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            should_advance = compare(get(bounds, index + step - 1), value)
            return when(should_advance, index + step).otherwise(index)

        return aggregate(steps, lit(0), advance)

    return transform(array(key), search)[0]
