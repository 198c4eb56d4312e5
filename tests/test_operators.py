"""Tests that compare the generic operators with built-in Spark equivalents or brute force."""

import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_first,
    expr,
    floor,
    format_string,
    last,
    levenshtein,
    lit,
    md5,
    nullif,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from tests.support import (
    to_multiset,
    get_physical_plan,
    collect_multiset,
    count_shuffled_rows,
)
from trialweave.operators import columns, joins, similarity
from trialweave.operators.ordering import (
    last_non_null_before,
    running_max_before,
    row_number_in_group,
    add_row_numbers,
    add_running_aggregates,
    running_sum_before,
)
from trialweave.operators.ranking import latest_per_key
from trialweave.operators.reshape import union_tables, unpivot_non_null
from trialweave.operators.similarity import find_one_edit_pairs
from trialweave.session import session_settings
from trialweave.workspace import materialize


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame with one hot key and some null keys and values."""
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["hot"] * 9 + ["a", "z", "", None]),
            row_id,
            rng.choice([None, 1, 2, row_id]),
        )
        for row_id in rng.sample(range(400), 400)
    ]
    return spark.createDataFrame(rows, "key string, id int, value int")


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_column_operators_handle_special_characters_in_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["a.b", "c d`", "e"])
    swapped_df = columns.rename_columns(df, {"a.b": "e", "e": "a.b", "unknown": "x"})
    assert columns.keep_columns(swapped_df, ["a.b", "c d`"]).first() == (3, 2)
    assert columns.drop_columns(df, ["a.b"]).columns == ["c d`", "e"]
    assert columns.prefix_columns(df, "p_", keep=["e"]).columns == [
        "p_a.b",
        "p_c d`",
        "e",
    ]


@pytest.mark.parametrize("operator", [columns.keep_columns, columns.drop_columns])
def test_missing_column_error_includes_column_name(spark, operator):
    with pytest.raises(columns.MissingColumnsError, match="Visit Date/Time"):
        operator(spark.range(1), ["id", "Visit Date/Time"])


def test_union_fills_missing_columns_and_preserves_empty_strings(spark):
    existing_df = spark.createDataFrame([("", "x")], "size string, note string")
    new_df = spark.createDataFrame([(5,), (5,)], "size bigint")
    assert collect_multiset(union_tables(existing_df, new_df)) == to_multiset(
        [("", "x"), ("5", None), ("5", None)]
    )


def test_unpivot_keeps_empty_rows_and_does_not_merge_rows(spark):
    wide_df = spark.createDataFrame(
        [("1", 1.5, "POS"), ("1", float("nan"), "NEG"), ("2", None, "NA")],
        "id string, cd8 double, `pd.l1` string",
    )
    long_df = unpivot_non_null(wide_df, ["id"], ["cd8", "pd.l1"], "assay", "result")
    assert collect_multiset(long_df) == to_multiset(
        [
            ("1", "cd8", "1.5"),
            ("1", "pd.l1", "POS"),
            ("1", "pd.l1", "NEG"),
            ("2", None, None),
        ]
    )
    assert "Exchange" not in get_physical_plan(long_df)


def test_latest_per_key_matches_row_number_window(lopsided):
    rank = row_number().over(
        Window.partitionBy("key").orderBy(desc("value"), desc("id"))
    )
    expected_df = lopsided.withColumn("rank", rank).filter("rank = 1").drop("rank")
    assert collect_multiset(
        latest_per_key(lopsided, ["key"], ["value", "id"])
    ) == collect_multiset(expected_df)


@pytest.mark.usefixtures("as_at_scale")
def test_add_row_numbers_supports_mixed_sort_directions(lopsided):
    sort_order = [desc_nulls_first("value"), "id"]
    numbered_df = add_row_numbers(lopsided, sort_order, "position", start=1)
    expected = [
        (*row, position)
        for position, row in enumerate(lopsided.orderBy(*sort_order).collect(), 1)
    ]
    assert collect_multiset(numbered_df) == to_multiset(expected)


@pytest.mark.usefixtures("as_at_scale")
def test_running_aggregates_match_window_functions_and_split_hot_key(lopsided):
    with session_settings(
        lopsided.sparkSession, {"spark.sql.shuffle.partitions": "16"}
    ):
        result_df = add_running_aggregates(
            lopsided,
            ["key"],
            [desc("id")],
            table_index="index",
            number=row_number_in_group(),
            total=running_sum_before("value"),
            greatest=running_max_before("value"),
            last=last_non_null_before("value"),
        )
        assert largest_partition_fraction(result_df.filter("number > 0")) < 0.4
    key_window = Window.partitionBy("key").orderBy(desc("id"))
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = lopsided.select(
        "*",
        row_number().over(Window.orderBy("key", desc("id"))) - 1,
        row_number().over(key_window),
        zeroifnull(F.sum("value").over(preceding_window)),
        F.max("value").over(preceding_window),
        last("value", ignorenulls=True).over(preceding_window),
    )
    assert collect_multiset(result_df) == collect_multiset(expected_df)


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["left", "full"])
def test_salted_outer_join_matches_unsalted_join(spark, lopsided, how, match_nulls):
    keys = ["hot"] * 5 + ["a", "lone"] + ["hot but unmatched", None] * 7
    right_df = spark.createDataFrame(list(enumerate(keys)), "number int, other string")
    salted_df = joins.skew_outer_join(
        lopsided, right_df, ["key"], ["other"], how, match_nulls=match_nulls
    )
    unsalted_df = lopsided.join(
        right_df, expr("key <=> other" if match_nulls else "key = other"), how
    )
    assert collect_multiset(salted_df) == collect_multiset(unsalted_df)
    assert (
        largest_partition_fraction(salted_df)
        < 0.5
        < largest_partition_fraction(unsalted_df)
    )


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize(("n_left", "n_right"), [(3, 9000), (9000, 3), (300, 300)])
def test_salting_evenly_distributes_duplicate_rows_from_one_partition(
    spark, monkeypatch, n_left, n_right
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 400)
    left_df = spark.range(n_left, numPartitions=1).select(lit("hot").alias("key"))
    right_df = spark.range(n_right, numPartitions=1).select(lit("hot").alias("other"))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = joins.skew_outer_join(
            materialize(left_df), materialize(right_df), ["key"], ["other"]
        )
        assert collect_multiset(joined_df) == {("hot", "hot"): n_left * n_right}
        assert largest_partition_fraction(joined_df) < 0.2


def test_clustered_join_keeps_each_cluster_contiguous(spark):
    left_df = spark.range(300).select(nullif("id", lit(7)).alias("key"))
    right_df = spark.range(200, 400).toDF("other")
    joined_df = joins.skew_outer_join(
        left_df, right_df, ["key"], ["other"], cluster=lambda k: floor(k / 10)
    )
    with session_settings(spark, joins.CLUSTERED_JOIN_SETTINGS):
        assert get_physical_plan(joined_df).count("Exchange") == 2
        rows = joined_df.collect()
    assert to_multiset(rows) == collect_multiset(
        left_df.join(right_df, col("key") == col("other"), "full")
    )
    cluster_runs = itertools.groupby(
        row.key // 10 for row in rows if row.key is not None
    )
    assert len(list(cluster_runs)) == 30


@pytest.mark.usefixtures("as_at_scale")
def test_hot_key_detection_does_not_recompute_join_input(spark):
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(batch.num_rows)
            yield batch

    keys_df = (
        spark.range(100)
        .select(col("id") % 2)
        .toDF("key")
        .mapInArrow(count_rows, "key long")
    )
    assert (
        joins.skew_outer_join(keys_df, spark.range(3), ["key"], ["id"]).count() == 101
    )
    assert rows_processed.value == 100


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_aqe_splits_hot_key_in_lookup_join_with_own_aggregate(spark, how):
    skewed_key = when(col("id") % 3 > 0, 0).otherwise(col("id"))
    df = spark.range(0, 20_000, numPartitions=8).select(
        skewed_key.alias("key"), md5(F.hex("id"))
    )
    counts_df = df.groupBy("key").count().filter("count > 1")
    settings = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, settings):
        joined_df = joins.join_lookup(df, counts_df, ["key"], how)
        expected_df = df.join(counts_df, "key", how)
        assert collect_multiset(joined_df) == collect_multiset(expected_df)
        assert "skew=true" in get_physical_plan(joined_df)


def test_join_lookup_rejects_mismatched_key_types(spark, lopsided):
    with pytest.raises(TypeError, match="id of type int to bigint"):
        joins.join_lookup(lopsided, spark.range(1), ["id"])


@pytest.mark.parametrize("decoys", [0, 500])
def test_substring_join_with_few_and_many_substrings(spark, decoys):
    texts = ["abab", "abab", "a%c", "", "é😀", None]
    substrings = [
        "ab",
        "ab",
        "bab",
        "%",
        "",
        "😀",
        "too long",
        *[f"#{n}" for n in range(decoys)],
    ]
    joined_df = joins.substring_join(
        spark.createDataFrame(zip(texts), "text string"),
        "text",
        spark.createDataFrame(zip([*substrings, None]), "needle string"),
    )
    assert collect_multiset(joined_df) == to_multiset(
        (t, s) for t in texts[:-1] for s in set(substrings) if s in t
    )


def test_one_edit_pairs_match_brute_force_levenshtein(spark):
    words = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product("aA😀", repeat=length)
    ]
    rows = [
        (scope, word) for scope, step in (("x", 1), ("y", 7)) for word in words[::step]
    ]
    query_df = spark.createDataFrame(rows[::3], "scope string, typed string")
    reference_df = spark.createDataFrame(rows, "scope string, known string")
    expected_df = query_df.join(reference_df, "scope").filter(
        levenshtein("typed", "known") == 1
    )
    assert collect_multiset(
        find_one_edit_pairs(query_df, reference_df, "scope")
    ) == collect_multiset(expected_df)


def test_one_edit_pairs_are_found_across_partitions_with_null_empty_and_duplicate_strings(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "SORTED_ROWS_PER_TASK", 500)
    words = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product("a?\n😀", repeat=n)
    ]
    rows = [(scope, word) for scope in ("x", "x", None) for word in [None, *words]]
    query_df = spark.createDataFrame(
        [*rows[:3], *rows[::3]], "scope string, typed string"
    )
    reference_df = spark.createDataFrame(rows, "scope string, known string")
    expected_df = (
        query_df.join(reference_df, "scope")
        .filter(levenshtein("typed", "known") == 1)
        .distinct()
    )
    assert collect_multiset(
        find_one_edit_pairs(query_df, reference_df, "scope")
    ) == collect_multiset(expected_df)
    assert find_one_edit_pairs(
        query_df.limit(0), reference_df.limit(0), "scope"
    ).isEmpty()


@pytest.mark.usefixtures("as_at_scale")
def test_reference_string_is_shuffled_twice_regardless_of_length(spark, monkeypatch):
    monkeypatch.setattr(similarity, "SORTED_ROWS_PER_TASK", 2_000)
    known_col = format_string("SPECIMEN-%08d", "id").alias("known")
    reference_df = spark.range(1_000).select(lit("x").alias("scope"), known_col)
    query_df = spark.createDataFrame(
        [("x", "SPECIMEN00000123")], "scope string, typed string"
    )
    pairs_df = find_one_edit_pairs(query_df, reference_df, "scope")
    assert collect_multiset(pairs_df) == {
        ("x", "SPECIMEN00000123", "SPECIMEN-00000123"): 1
    }
    assert 2_000 <= count_shuffled_rows(pairs_df) < 2_100
