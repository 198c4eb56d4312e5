"""Document keys and deduplication, for joining results from narrow tables back to the texts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws

from trialweave.operators.joins import join_lookup
from trialweave.workspace import materialize


def row_key(doc_id: Column, content_hash: Column) -> Column:
    """Build a join key that distinguishes rows even when ids are null or duplicated.

    The key is a string because a struct is read back from a stored table with a different type,
    and the resulting cast would add a shuffle to joins on it.
    """
    return concat_ws(":", doc_id, F.hex(content_hash))


def deduplicate_by_key(df: DataFrame, key_col: str, keys_df: DataFrame) -> DataFrame:
    """Keep one row per ``key_col`` value, given every row's key in the single-column ``keys_df``.

    Duplicates are counted in that narrow table, so rows with unique keys skip the aggregation.
    For duplicated keys, each task emits one row per key, regardless of how many it holds.
    """
    key_counts = keys_df.toDF(key_col).groupBy(key_col).count()
    duplicate_keys = materialize(key_counts.filter(col("count") > 1).select(key_col))
    if duplicate_keys.isEmpty():
        return df
    deduplicated = join_lookup(
        df, duplicate_keys, [key_col], "left_semi"
    ).dropDuplicates([key_col])
    return join_lookup(df, duplicate_keys, [key_col], "left_anti").union(deduplicated)
