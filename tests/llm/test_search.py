"""Tests for exact top-k search."""

from operator import mul

import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.llm.support import (
    assert_leading_columns_match_sql,
    create_df,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import to_multiset, collect_multiset, get_sample_tables_dir
from trialweave.llm import jobs, search, sql
from trialweave.llm.search import top_k_search
from trialweave.llm.vectors import TILES_PER_TASK, join_tiles
from trialweave.workspace import materialize

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries: list[tuple], candidates: list[tuple], k: int):
    for query_id, query in queries:
        scores = [
            (-sum(map(mul, query, vector)), n)
            for n, vector in candidates
            if n != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize(
    ("n_slices", "spread"), [(1, 50), (2, 50), (3, 2), (2, 2**28), (8, 9)]
)
def test_tiled_search_matches_brute_force(spark, n_slices, spread):
    vectors = np.random.default_rng(n_slices).integers(0, spread, (300, 7))
    vectors[::2] -= spread // 2
    vectors[100:200] = vectors[0]
    vectors[250] = 0
    candidates = list(enumerate(vectors.tolist()))
    queries = [*candidates[::10], (-1, [-spread] * 7), (-2, [1]), (-3, [])]
    input_dfs = create_df(spark, queries, VECTORS_SCHEMA), create_df(
        spark, candidates, VECTORS_SCHEMA
    )
    result = top_k_search(
        *input_dfs, 5, n_slices=n_slices, query_block=16, candidate_block=50
    )
    assert collect_multiset(result) == to_multiset(
        brute_force_top_k(queries, candidates, 5)
    )


def test_finds_negative_score_top_k_that_rank_first_in_no_slice(spark):
    skewed_vectors = [
        (n, [1, 100 + n] if n % 2 else [100 + n, 1]) for n in range(1, 41)
    ]
    candidates = create_df(
        spark, [*skewed_vectors, (50, [30, 30]), (51, [31, 30])], VECTORS_SCHEMA
    )
    result = top_k_search(
        create_df(spark, [(0, [-1, -1])], VECTORS_SCHEMA), candidates, 2
    )
    assert collect_multiset(result) == to_multiset([(0, 1, 50, -60), (0, 2, 51, -61)])


def test_dense_cluster_does_not_materialize_all_pairs(spark, monkeypatch):
    def materialize_spy(df):
        row_counts.append((materialized_df := materialize(df)).count())
        return materialized_df

    row_counts, rng = [], np.random.default_rng(0)
    monkeypatch.setattr(search, "materialize", materialize_spy)
    monkeypatch.setattr(search, "_SCORES_PER_STEP", 10_000)
    vectors = np.array([200, 100] * 8) + rng.integers(-3, 4, (3000, 16))
    candidates = list(enumerate(vectors.tolist()))
    queries = candidates[::30]
    result = top_k_search(
        create_df(spark, queries, VECTORS_SCHEMA),
        create_df(spark, candidates, VECTORS_SCHEMA),
        5,
    )
    assert collect_multiset(result) == to_multiset(
        brute_force_top_k(queries, candidates, 5)
    )
    assert max(row_counts) < 0.06 * len(queries) * len(candidates)


def test_scores_are_exact_within_int64_and_null_on_overflow(spark):
    queries = [(0, [2**31, 0]), (-1, [2**62, 2**62])]
    candidates = [
        (1, [5 * 2**28, 0]),
        (2, [2**31, 0]),
        (3, [2**62, 1 - 2**62]),
        (4, [-(2**32), 0]),
    ]
    candidates += [(vec_id, [vec_id % 7, 1]) for vec_id in range(5, 40)]
    input_dfs = create_df(spark, queries, VECTORS_SCHEMA), create_df(
        spark, candidates, VECTORS_SCHEMA
    )
    for k in (3, 50):
        expected = [
            (*ranked_pair, score if -(2**63) <= score < 2**63 else None)
            for *ranked_pair, score in brute_force_top_k(queries, candidates, k)
        ]
        assert collect_multiset(
            top_k_search(*input_dfs, k, query_block=1, candidate_block=4)
        ) == to_multiset(expected)
    assert {(0, 2, 2, 2**62), (0, 3, 1, 5 * 2**59), (0, 39, 4, -(2**63))} < set(
        expected
    )
    assert (-1, 33, 3, 2**62) in expected


def test_parallelism_scales_with_query_blocks(spark):
    def count_non_empty_partitions(n_query_blocks: int) -> int:
        tiles = (
            spark.range(n_query_blocks).toDF("query_block").withColumn("block", lit(0))
        )
        joined = join_tiles(tiles, spark.range(1).toDF("block"), n_query_blocks, 1)
        partition_sizes = collect_multiset(joined.select(spark_partition_id()))
        assert partition_sizes.total() == n_query_blocks
        return len(partition_sizes)

    assert (
        count_non_empty_partitions(1)
        < count_non_empty_partitions(8 * TILES_PER_TASK)
        < 32
        < count_non_empty_partitions(99 * TILES_PER_TASK)
    )


def test_matches_reference_sql_on_sample_data(spark):
    tables_dir = get_sample_tables_dir("sf0.1")
    result = jobs.nearest_embeddings(spark, tables_dir)
    assert_leading_columns_match_sql(result, sql.NEAREST_EMBEDDINGS, tables_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    invalid_vectors = [
        None,
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1e30],
    ]
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5, 0.5]),
        (1, [0.5, 0.5]),
        (2, [1e15]),
        (None, [1.0, 1.0]),
    ]
    rows += [(50 * i, vector) for i, vector in enumerate(invalid_vectors, 1)]
    embeddings = with_conflicting_columns(
        create_df(spark, rows, "vec_id long, embedding array<float>")
    )
    result = jobs.nearest_embeddings(
        spark, write_corpus(tmp_path, embeddings=embeddings)
    )
    assert collect_multiset(result) == to_multiset(
        [(0, 1, 2, None), (0, 2, 1, 256 * 128 - 128)]
    )
    tables_dir = write_corpus(tmp_path, embeddings=embeddings.limit(0))
    assert jobs.nearest_embeddings(spark, tables_dir).isEmpty()
