"""Selecting one row or value per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, min_by, struct

from trialweave.functions.base import quoted


def most_common(value_col: str, count_col: str) -> Column:
    """Aggregate to the value with the highest count, breaking ties by the smallest value."""
    return min_by(value_col, struct(-col(count_col), value_col))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values. Nulls sort lowest.

    Uses an aggregate rather than a window: each task emits one row per key, so hot keys add no
    cost, and it also works on streaming DataFrames. ``order_by`` should break all ties.
    """
    payload = struct(*[quoted(name) for name in df.columns if name not in keys])
    latest = max_by(payload, struct(*map(quoted, order_by)))
    return (
        df.groupBy(*map(quoted, keys))
        .agg(latest.alias("_latest"))
        .select(*map(quoted, keys), "_latest.*")
        .select(*map(quoted, df.columns))
    )
