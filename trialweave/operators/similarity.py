"""Similarity joins built on equi-joins, avoiding all-pairs comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    array_size,
    col,
    explode,
    length,
    levenshtein,
    lit,
    min_by,
    overlay,
    pmod,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from trialweave.operators.joins import join_lookup
from trialweave.operators.ranking import latest_per_key
from trialweave.operators.sizing import SORTED_ROWS_PER_TASK
from trialweave.workspace import materialize

# How many of a set's smallest member hashes form an LSH bucket key, from least to most selective.
_BUCKET_DEPTHS = (2, 3, 4, 5, 6, 8, 11, 16, 24, 36, 54, 80)


def find_one_edit_pairs(
    queries: DataFrame, references: DataFrame, within: str
) -> DataFrame:
    """Find all pairs of strings that differ by one inserted, deleted or substituted character.

    Each side has the blocking column ``within``, on which pairs must agree, and one string column.
    The join key is the string with one position deleted, so only true matches share a key. Each
    string yields about one key per character in ``references`` and about three in ``queries``,
    which should be the smaller side.

    Keys are generated after the shuffle. Strings that differ at an odd position agree at all even
    positions, and vice versa, so partitioning by that half of the characters co-locates them and
    shuffles each reference string only twice. Unlike a prefix, alternating characters also spread
    IDs that share a prefix. Both sides are read twice, so they should be cheap to read.
    """
    (query_col,), (ref_col,) = (
        queries.drop(within).columns,
        references.drop(within).columns,
    )
    position = col("place")
    gap = col("gap")
    parity = col("parity")
    key_counts = queries.select(3 * (length(query_col) + 1)).union(
        references.select(length(ref_col) + 1)
    )
    (n_keys,) = key_counts.toDF("keys").agg(zeroifnull(F.sum("keys"))).first()
    n_partitions = n_keys // SORTED_ROWS_PER_TASK + 1

    def partition_by_alternate_chars(
        df: DataFrame, text: Column, offset: Column
    ) -> DataFrame:
        alternate_chars = regexp_replace(substr(text, offset + 1), "(?s)(.).?", "$1")
        partition_id = pmod(
            F.hash(within, length(text), offset, alternate_chars), lit(n_partitions)
        )
        return df.withColumn("task", partition_id).repartitionById(n_partitions, "task")

    def delete_char(text: Column, pos: Column) -> Column:
        return overlay(text, lit(""), pos, 1)

    def build_join_key(text: Column) -> Column:
        return xxhash64(
            gap, when(gap == 0, text).otherwise(delete_char(text, gap))
        ).alias("key")

    # Undo the edit, leaving a wildcard character at position `gap`. A gap of 0 means no wildcard.
    edit, text = col("edit"), col(query_col)
    corrected = (
        when(edit == "added", delete_char(text, position))
        .when(edit == "omitted", overlay(text, lit("?"), position, 0))
        .otherwise(text)
    )
    edits = (
        queries.withColumn("edit", explode(lit(["replaced", "omitted", "added"])))
        .withColumn("place", explode(sequence(lit(1), length(query_col) + 1)))
        .filter((position <= length(query_col)) | (edit == "omitted"))
    )
    edit_gap = when(edit == "added", 0).otherwise(position)
    query_variants = partition_by_alternate_chars(
        edits, corrected, edit_gap % 2
    ).withColumn("gap", edit_gap)

    refs_by_parity = references.withColumn("parity", explode(lit([0, 1]))).filter(
        parity <= length(ref_col)
    )
    gaps = explode(sequence(parity, length(ref_col), lit(2)))
    ref_variants = partition_by_alternate_chars(
        refs_by_parity, col(ref_col), parity
    ).withColumn("gap", gaps)

    # Force a sort-merge join: Spark underestimates the exploded keys and might broadcast them.
    candidates = join_lookup(
        ref_variants.select("task", within, ref_col, build_join_key(col(ref_col))),
        query_variants.select(
            "task", within, query_col, build_join_key(corrected)
        ).hint("merge"),
        ["task", "key", within],
        "inner",
    )
    matches = candidates.filter(levenshtein(query_col, ref_col, 1) == 1)
    return matches.select(within, query_col, ref_col).distinct()


def find_nearest_sets(
    queries: DataFrame, references: DataFrame, n_hashes: int = 32
) -> DataFrame:
    """Find the approximate nearest neighbor of each query set among the reference sets.

    Both sides have a unique ``name`` and an array of distinct ``members``. The result has
    ``name``, ``donor`` (the matched reference) and the pair's exact Jaccard ``similarity``.

    Uses MinHash LSH at several depths. For each hash function, sets whose smallest few member
    hashes agree share a bucket, and a deeper bucket implies higher similarity. Each bucket keeps
    only its smallest reference set, so the cost is linear regardless of bucket size. Increasing
    ``n_hashes`` improves the matches.
    """
    preference = struct(array_size("members"), xxhash64("bucket", "name"))
    ref_buckets = _assign_lsh_buckets(references, n_hashes)
    best_per_bucket = materialize(
        ref_buckets.groupBy("bucket").agg(min_by("name", preference).alias("donor"))
    )
    # Materialize, since Spark underestimates the exploded sets and might broadcast them.
    query_buckets = materialize(
        _assign_lsh_buckets(queries, n_hashes).select("name", "bucket")
    )
    candidates = join_lookup(query_buckets, best_per_bucket, ["bucket"], "inner")
    pairs = join_lookup(
        candidates.select("name", "donor").distinct().join(queries, "name"),
        references.select("name", "members").toDF("donor", "offered"),
        ["donor"],
        "inner",
    )
    overlap = array_size(array_intersect("members", "offered"))
    similarity = overlap / (array_size("members") + array_size("offered") - overlap)
    scored = pairs.select("name", "donor", similarity.alias("similarity"))
    return latest_per_key(scored, ["name"], ["similarity", "donor"])


def _assign_lsh_buckets(sets: DataFrame, n_hashes: int) -> DataFrame:
    sorted_hashes = sort_array(
        transform("members", lambda member: xxhash64("ranking", member))
    )
    size = array_size("members")
    depths = array_append(
        F.filter(lit(list(_BUCKET_DEPTHS)), lambda depth: depth < size), size
    )
    return (
        sets.withColumn("depths", depths)
        .withColumn("ranking", explode(sequence(lit(1), lit(n_hashes))))
        .withColumn("ranked", sorted_hashes)
        .withColumn("depth", explode("depths"))
        .select(
            "name", "members", xxhash64(F.slice("ranked", 1, "depth")).alias("bucket")
        )
    )
