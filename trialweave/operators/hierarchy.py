"""Flatten a parent-child hierarchy into one row per path."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from trialweave.operators.columns import keep_columns, prefix_columns
from trialweave.operators.joins import skew_outer_join


def flatten_hierarchy(
    df: DataFrame,
    *,
    node: str,
    parent: str,
    within: Sequence[str],
    levels: int,
    depth: Column,
    root_columns: Sequence[str],
    child_columns: Sequence[str],
) -> DataFrame:
    """Return one row per root-to-leaf path, with columns prefixed ``l1_``, ``l2_``, ... by level.

    A root has a null ``parent``. A row's children match it on the ``within`` columns and have its
    ``node`` as their ``parent``. A path ends at a leaf or at ``depth``, an expression over the
    ``within`` columns; the columns of the remaining ``levels`` are null. Trees with a null depth
    are excluded.

    Trees of all depths share the same ``levels - 1`` joins, which salt skewed parent keys. The
    joins run bottom-up so that paths that end early don't cause skew on a null join key.
    """

    def select_level(level: int) -> DataFrame:
        level_filter = col(parent).isNull() if level == 1 else col(parent).isNotNull()
        return prefix_columns(df.filter(level_filter & (depth >= level)), f"l{level}_")

    def join_keys(level: int, id_col: str) -> list[str]:
        return [f"l{level}_{name}" for name in (*within, id_col)]

    paths = select_level(levels)
    for level in range(levels - 1, 0, -1):
        paths = skew_outer_join(
            select_level(level),
            paths,
            join_keys(level, node),
            join_keys(level + 1, parent),
            "left",
        )
    columns_by_level = [root_columns, *[child_columns] * (levels - 1)]
    return keep_columns(
        paths,
        [
            f"l{level}_{name}"
            for level, names in enumerate(columns_by_level, 1)
            for name in names
        ],
    )
