"""Tests that compare the approximate jobs with exact results."""

import bisect
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support import run_sql, get_sample_tables_dir
from trialweave.plans.assays.jobs import approx_assay_quantiles
from trialweave.plans.assays.sql import FINITE_VALUES
from trialweave.plans.lab.containers import estimate_distinct_counts
from trialweave.plans.lab.jobs import approx_specimen_counts
from trialweave.plans.lab.sql import EXACT_SPECIMEN_COUNTS
from trialweave.plans.landing.jobs import approx_frequent_labels, approx_nearest_header
from trialweave.plans.landing.sql import CSV_HEADER_LABELS, HEADER_SIMILARITIES


@pytest.fixture(params=["hostile", "sf0.1"])
def tables(request, hostile):
    return (
        hostile if request.param == "hostile" else get_sample_tables_dir(request.param)
    )


def test_distinct_counts_are_within_five_percent(spark, tables):
    exact = {
        study: counts
        for study, *counts in run_sql(EXACT_SPECIMEN_COUNTS, tables).fetchall()
    }
    estimates = approx_specimen_counts(spark, tables).collect()
    assert Counter(row.study_id for row in estimates) == Counter(list(exact))
    for study, row_count, *distinct_counts in estimates:
        assert row_count == exact[study][0]
        assert distinct_counts == pytest.approx(exact[study][1:], rel=0.05, abs=2)


def test_duplicates_do_not_change_distinct_estimate_for_large_study(spark):
    id_columns = dict.fromkeys(
        ["screening_number", "accession_number", "specimen_id"], F.hex("id")
    )
    unique_df = spark.range(200_000).withColumns({"study_id": lit("S"), **id_columns})
    baseline, with_duplicates = (
        estimate_distinct_counts(df).first()
        for df in (unique_df, unique_df.union(unique_df).repartition(5))
    )
    assert (
        baseline.specimens
        == with_duplicates.specimens
        == pytest.approx(200_000, rel=0.03)
    )


def test_quantile_rank_error_is_within_one_percent(spark, tables):
    values_by_group = defaultdict(list)
    for study, assay, value in (
        run_sql(FINITE_VALUES, tables).order("amount").fetchall()
    ):
        values_by_group[study, assay].append(value)
    estimates = approx_assay_quantiles(spark, tables).collect()
    assert Counter(row[:2] for row in estimates) == Counter(list(values_by_group))
    for study, assay, count, *quantiles in estimates:
        sorted_values = values_by_group[study, assay]
        assert count == len(sorted_values) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.05, 0.5, 0.95), quantiles):
            min_rank = bisect.bisect_left(sorted_values, estimate) + 1
            max_rank = bisect.bisect_right(sorted_values, estimate)
            tolerance = 0.01 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_finds_all_frequent_labels_and_excludes_rare_ones(spark, tables):
    exact = Counter(
        label for _, _, label in run_sql(CSV_HEADER_LABELS, tables).fetchall()
    )
    total = exact.total()
    estimates = approx_frequent_labels(spark, tables).collect()
    assert {row.label for row in estimates} >= {
        label for label in exact if exact[label] >= total / 200
    }
    for label, occurrences, total_labels in estimates:
        assert total_labels == total and exact[label] >= total / 400
        assert abs(occurrences - exact[label]) <= total / 400


def test_approx_nearest_header_is_close_to_best_match(spark, tables):
    exact = defaultdict(dict)
    for query, candidate, similarity in run_sql(HEADER_SIMILARITIES, tables).fetchall():
        exact[query][candidate] = similarity
    approx = {}
    for query, candidate, similarity in approx_nearest_header(spark, tables).collect():
        assert query not in approx and similarity == exact[query][candidate] >= 0.4
        approx[query] = similarity
    best = {query: max(similarities.values()) for query, similarities in exact.items()}
    is_near_best = [
        approx.get(query, 0) >= best[query] - 0.1
        for query in best
        if best[query] >= 0.6
    ]
    assert is_near_best and sum(is_near_best) >= 0.95 * len(is_near_best)
