"""Skew-resistant joins for inputs where one key holds a large share of the rows."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    substr,
    transform,
    when,
    xxhash64,
)

from trialweave.functions.base import as_column, quoted
from trialweave.operators.sizing import (
    collect_if_small,
    has_input_column,
    estimate_input_bytes,
    is_plain_scan,
)
from trialweave.workspace import materialize

# A key that produces more join output rows than this is salted across several tasks.
HOT_KEY_ROWS = 100_000

# Outer joins skip hot key detection for inputs below this size, since they fit in one task.
MIN_SEARCHED_BYTES = 16 * 1024 * 1024

# Maximum file list lengths for a broadcast join and for predicate pushdown, respectively.
MAX_BROADCAST_FILES = 100_000
MAX_PUSHED_DOWN_FILES = 1_000

# Lets a join use inputs that are partitioned by a subset of its join keys.
CLUSTERED_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

# At most this many keys are salted. Any other key has under a thousandth of the rows.
_MAX_HOT_KEYS = 1_000
_MAX_INLINE_NEEDLES = 200


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    also: Column | None = None,
) -> DataFrame:
    """Join ``lookup`` to ``rows`` so that adaptive query execution (AQE) can split skewed keys.

    Spark splits a skewed partition only if both inputs come directly from a shuffle. An input that
    was just aggregated by the join keys does not, so all rows of a hot key would land in one task.
    Adding the key hash to the join condition forces a shuffle on each input, and lets the join
    sort by a number instead of by strings that mostly share a prefix.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Except in an inner join, the
    skew must be on the ``rows`` side; use :func:`skew_outer_join` otherwise. ``also`` is an
    additional join condition.
    """
    lookup_keys = [f"_lookup_{key}" for key in keys]
    lookup = lookup.withColumnsRenamed(dict(zip(keys, lookup_keys)))
    condition = _hashed_join_condition(rows, keys, lookup, lookup_keys, match_nulls)
    if also is not None:
        condition &= also
    return rows.join(lookup, condition, how).drop(*lookup_keys)


def join_files(rows: DataFrame, files: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows that belong to one of ``files``, with any extra columns from ``files``.

    ``keys`` must include ``file_path``. A short file list is broadcast to avoid shuffling the rows,
    and is also pushed down to the scan, which then skips the other files' row groups. A long list
    falls back to a regular join.
    """
    collected_files = collect_if_small(files, MAX_BROADCAST_FILES)
    if collected_files is None:
        return join_lookup(rows, files, keys, "inner")
    if collected_files.num_rows <= MAX_PUSHED_DOWN_FILES:
        rows = rows.filter(
            col("file_path").isin(collected_files["file_path"].to_pylist())
        )
    return rows.join(
        broadcast(rows.sparkSession.createDataFrame(collected_files, files.schema)),
        list(keys),
    )


def skew_outer_join(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    how: str = "full",
    *,
    match_nulls: bool = False,
    multiplies: bool = False,
    cluster: Callable[..., Column] | None = None,
) -> DataFrame:
    """Run a ``left`` or ``full`` join that salts hot keys and keeps both sides' key columns.

    AQE cannot split the right side of a left join or either side of a full join, and it does not
    detect keys with few input rows but a large fan-out. The keys of large inputs are therefore
    counted first. A hot key's rows on its larger side are salted by row position, and the matching
    rows on the other side are replicated to every salt value. Salting does not change the result.

    Any input that is not a plain scan is materialized first, so that it is computed only once and
    a retried task reads its rows in the same order and assigns the same salts.

    The two sides must not share a column name. Set ``multiplies`` if the join may fan out, to
    detect hot keys in small inputs too.

    ``cluster`` maps a side's keys to a coarser value shared by similar rows. If no key is hot,
    those rows stay co-located and compress better. Use it with ``CLUSTERED_JOIN_SETTINGS``.
    """
    if multiplies or any(map(_may_have_hot_keys, (left, right))):
        return _salted_join(
            left, right, left_keys, right_keys, how, match_nulls, cluster
        )
    return _unsalted_join(left, right, left_keys, right_keys, how, match_nulls, cluster)


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join on keys that may repeat on both sides, salting them based on output size.

    Two thousand rows on each side produce four million, so keys are counted regardless of input
    size. Hot keys are salted as in :func:`skew_outer_join`. The sides must share only ``keys``.
    """
    right_keys = [f"_paired_{key}" for key in keys]
    right = right.withColumnsRenamed(dict(zip(keys, right_keys)))
    return _salted_join(left, right, keys, right_keys, "inner", False).drop(*right_keys)


def substring_join(rows: DataFrame, text: str, patterns: DataFrame) -> DataFrame:
    """Join each row to every distinct value of the single-column ``patterns`` found in ``text``.

    A small set of patterns is inlined as a literal array. A large set is equi-joined to the text's
    substrings of the same lengths, which avoids a cross join.
    """
    (pattern_col,) = patterns.columns
    patterns = patterns.dropna()
    collected_patterns = collect_if_small(patterns, _MAX_INLINE_NEEDLES)
    if collected_patterns is not None:
        values = lit(collected_patterns[pattern_col].unique().to_pylist()).cast(
            "array<string>"
        )
        matches = F.filter(values, lambda value: col(text).contains(value))
        return rows.withColumn(pattern_col, explode(matches))

    def extract_substrings(length: Column) -> Column:
        starts = sequence(lit(1), greatest(F.length(text) - length + 1, lit(1)))
        return transform(starts, lambda start: substr(col(text), start, length))

    lengths = patterns.agg(collect_set(F.length(pattern_col))).first()[0]
    candidates = array_distinct(flatten(transform(lit(lengths), extract_substrings)))
    substrings = (
        rows.select(text).distinct().withColumn(pattern_col, explode(candidates))
    )
    return join_lookup(
        rows,
        join_lookup(substrings, patterns, [pattern_col], "left_semi"),
        [text],
        "inner",
    )


def _may_have_hot_keys(rows: DataFrame) -> bool:
    """Return whether the rows come from large tables or from a join that fanned out a hot key."""
    return estimate_input_bytes(rows) >= MIN_SEARCHED_BYTES or has_input_column(
        rows, "_slots"
    )


def _unsalted_join(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    how: str,
    match_nulls: bool,
    cluster: Callable[..., Column] | None,
) -> DataFrame:
    condition = _hashed_join_condition(left, left_keys, right, right_keys, match_nulls)
    if cluster is None:
        return left.join(right, condition, how)
    left_hash, right_hash = (
        xxhash64(cluster(*map(as_column, keys))) for keys in (left_keys, right_keys)
    )
    return left.repartition(left_hash).join(
        right.repartition(right_hash), (left_hash == right_hash) & condition, how
    )


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    how: str,
    match_nulls: bool,
    cluster: Callable[..., Column] | None = None,
) -> DataFrame:
    columns = [*left.columns, *right.columns]
    condition = _hashed_join_condition(left, left_keys, right, right_keys, match_nulls)
    left, right = (
        side if is_plain_scan(side) else materialize(side) for side in (left, right)
    )
    hot_keys = _find_hot_keys(left, right, left_keys, right_keys, match_nulls)
    if hot_keys is None:
        return _unsalted_join(
            left, right, left_keys, right_keys, how, match_nulls, cluster
        )

    left, right = _add_salt(left, left_keys, hot_keys, "_left"), _add_salt(
        right, right_keys, hot_keys, "_right"
    )
    left_salt = col("_left_slot")
    right_salt = col("_right_slot")
    # A replicated row always matches under some salt, so its unmatched replicas must be dropped.
    is_extra_replica = (left_salt.isNull() | right_salt.isNull()) & coalesce(
        "_left_is_copy", "_right_is_copy"
    )
    joined = left.join(right, condition & (left_salt == right_salt), how)
    return joined.filter(~is_extra_replica).select(*map(quoted, columns))


def _hashed_join_condition(
    left: DataFrame,
    left_keys: Sequence[str],
    right: DataFrame,
    right_keys: Sequence[str],
    match_nulls: bool,
) -> Column:
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for left_key, right_key in zip(left_keys, right_keys):
        # Equal numbers of different types hash differently and would silently fail to match.
        if left_types[left_key] != right_types[right_key]:
            raise TypeError(
                f"Cannot join {left_key} of type {left_types[left_key]} to {right_types[right_key]}"
            )
    same_hash = xxhash64(*map(quoted, left_keys)) == xxhash64(*map(quoted, right_keys))
    return same_hash & _keys_equal(left_keys, right_keys, match_nulls)


def _keys_equal(
    left_keys: Sequence[str], right_keys: Sequence[str], match_nulls: bool
) -> Column:
    pairs = zip(map(as_column, left_keys), map(as_column, right_keys), strict=True)
    return reduce(and_, [a.eqNullSafe(b) if match_nulls else a == b for a, b in pairs])


def _find_hot_keys(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    match_nulls: bool,
) -> DataFrame | None:
    """Return hot keys with their salt count (``_slots``) and replicated side (``_copied``), if any."""
    spark = left.sparkSession
    keys = [f"_hot_{index}" for index in range(len(left_keys))]
    all_keys = left.select(*map(quoted, left_keys), lit(True)).union(
        right.select(*map(quoted, right_keys), lit(False))
    )
    left_count = count_if("is_left")
    right_count = count_if(~col("is_left"))
    has_match = (
        _keys_equal(keys, keys, match_nulls) & (left_count > 0) & (right_count > 0)
    )
    output_rows = when(has_match, left_count.cast("double") * right_count).otherwise(
        left_count + right_count
    )
    max_salts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_salts = least(ceil(col("rows") / HOT_KEY_ROWS), lit(max_salts)).cast("int")
    replicated_side = when(
        has_match, when(left_count < right_count, "_left").otherwise("_right")
    )
    hot_keys = (
        all_keys.toDF(*keys, "is_left")
        .groupBy(*keys)
        .agg(output_rows.alias("rows"), replicated_side.alias("_copied"))
        .filter(col("rows") > HOT_KEY_ROWS)
        .orderBy(desc("rows"))
        .limit(_MAX_HOT_KEYS)
        .select(*keys, n_salts.alias("_slots"), "_copied")
    )
    collected = hot_keys.toArrow()
    return (
        spark.createDataFrame(collected, hot_keys.schema)
        if collected.num_rows
        else None
    )


def _add_salt(
    rows: DataFrame, keys: Sequence[str], hot_keys: DataFrame, side: str
) -> DataFrame:
    """Add a salt column and repartition by the join keys and the salt.

    Without the explicit repartition, AQE would coalesce the small salted partitions into one task.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = coalesce("_slots", lit(1))
    is_replica = col("_copied").eqNullSafe(side)
    salt = pmod(F.hash(monotonically_increasing_id()), n_salts)
    salt_values = when(is_replica, sequence(lit(0), n_salts - 1)).otherwise(
        array("_turn")
    )
    return (
        rows.join(
            broadcast(hot_keys),
            _keys_equal(keys, hot_keys.columns[: len(keys)], True),
            "left",
        )
        .withColumns({"_turn": salt, f"{side}_is_copy": is_replica})
        .withColumn(f"{side}_slot", explode(salt_values))
        .drop("_turn", *hot_keys.columns)
        .repartition(
            n_partitions,
            xxhash64(*map(quoted, keys)),
            *map(quoted, keys),
            f"{side}_slot",
        )
    )
