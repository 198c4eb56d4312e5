"""Tests for model accuracy on held-out data and behavior with little or no training data."""

import itertools
import json
from datetime import date, datetime

import numpy as np
import pytest

from tests.hostile import make_tiff_header
from tests.support import (
    assert_matches_sql,
    to_multiset,
    collect_multiset,
    run_sql,
    get_sample_tables_dir,
    write_tables,
)
from trialweave.plans.assays.jobs import assay_profile_clusters
from trialweave.plans.assays.results import CELL_MARKERS
from trialweave.plans.lab.jobs import specimen_rejection_model
from trialweave.plans.lab.sql import CONTAINERS_TO_SCORE
from trialweave.plans.landing.jobs import label_mapping_model
from trialweave.plans.landing.sql import MAPPING_EXAMPLES
from trialweave.plans.slides.jobs import magnification_model

EARLY = datetime(2023, 1, 1)
LATE = datetime(2023, 7, 1)
BEFORE_ALL_DATA = date(2000, 1, 1)


def test_rejection_model_meets_auc_threshold_and_is_calibrated(spark):
    tables_dir = get_sample_tables_dir("sf0.1")
    result_df = specimen_rejection_model(spark, tables_dir)
    assert_matches_sql(result_df.drop("risk"), CONTAINERS_TO_SCORE, tables_dir)
    scored_pdf = result_df.toPandas()
    num_rejected = scored_pdf.rejected.sum()
    num_accepted = (~scored_pdf.rejected).sum()
    roc_auc = (
        scored_pdf.risk.rank()[scored_pdf.rejected].mean() - (num_rejected + 1) / 2
    ) / num_accepted
    assert roc_auc >= 0.72
    assert scored_pdf.risk.mean() == pytest.approx(scored_pdf.rejected.mean(), abs=0.03)
    feature_groups = scored_pdf.groupby(
        ["specimen_class", "transit_days"], dropna=False
    )
    assert feature_groups.risk.nunique().max() == 1


def test_rejection_risk_without_training_data(spark, hostile):
    scored_df = specimen_rejection_model(spark, hostile, cutoff=BEFORE_ALL_DATA)
    assert set(collect_multiset(scored_df, "risk")) == {(0.5,)}


def test_magnification_model_is_accurate_on_holdout_images(spark):
    images_pdf = magnification_model(spark, get_sample_tables_dir("sf0.1")).toPandas()
    train_classes = set(images_pdf[images_pdf.in_training].known_magnification)
    holdout_pdf = images_pdf[~images_pdf.in_training].dropna(
        subset="known_magnification"
    )
    assert (
        images_pdf.file_path.is_unique
        and set(images_pdf.predicted_magnification) <= train_classes
    )
    assert (
        holdout_pdf.predicted_magnification == holdout_pdf.known_magnification
    ).mean() >= 0.85


@pytest.mark.parametrize(("first_seen", "predicted"), [(EARLY, "20x"), (LATE, None)])
def test_magnification_model_does_not_train_on_images_after_cutoff(
    spark, tmp_path, first_seen, predicted
):
    files = [
        {
            "file_path": path,
            "size_bytes": size,
            "modified_at": modified_at,
            "head_bytes": make_tiff_header(text),
        }
        for path, size, modified_at, text in (
            ("a.svs", 10, first_seen, "AppMag=20"),
            ("b.bif", 99, LATE, "AppMag=40"),
            ("empty.svs", 0, EARLY, "AppMag=5"),
        )
    ]
    result_df = magnification_model(spark, write_tables(tmp_path, slide_files=files))
    assert collect_multiset(result_df, "predicted_magnification") == {(predicted,): 2}


def test_magnification_model_learns_class_that_is_a_minority_at_every_file_size(
    spark, tmp_path
):
    samples = [
        (step, magnification)
        for step in range(200)
        for magnification in [step + 100] * 3 + [20] * 2
    ]
    files = [
        {
            "file_path": f"{i}.svs",
            "size_bytes": int(1e4 * 1.1**step),
            "modified_at": EARLY,
            "head_bytes": make_tiff_header(f"AppMag={magnification}"),
        }
        for i, (step, magnification) in enumerate(samples)
    ]
    result_df = magnification_model(spark, write_tables(tmp_path, slide_files=files))
    assert ("20x",) in collect_multiset(result_df, "predicted_magnification")


def test_label_mapping_model_is_accurate_even_for_unseen_labels(spark):
    tables_dir = get_sample_tables_dir("sf0.1")
    result_df = label_mapping_model(spark, tables_dir)
    examples = run_sql(MAPPING_EXAMPLES, tables_dir)
    holdout_examples = examples.filter("NOT in_training").select(
        "* EXCLUDE (in_training)"
    )
    assert collect_multiset(result_df.drop("predicted_name")) == to_multiset(
        holdout_examples.fetchall()
    )

    train_pdf = examples.filter("in_training").df()
    holdout_pdf = result_df.toPandas()
    assert holdout_pdf.predicted_name.isin(train_pdf.standard_name).all()
    assert holdout_pdf.groupby("old_name").predicted_name.nunique().max() == 1
    known_class_pdf = holdout_pdf[
        holdout_pdf.standard_name.isin(train_pdf.standard_name)
    ]
    is_correct = known_class_pdf.predicted_name == known_class_pdf.standard_name
    assert is_correct.mean() >= 0.9
    assert is_correct[~known_class_pdf.old_name.isin(train_pdf.old_name)].mean() >= 0.75


@pytest.mark.parametrize(("first_seen", "predicted"), [(EARLY, "visit"), (LATE, None)])
def test_dissimilar_label_still_maps_to_name_from_training_set(
    spark, tmp_path, first_seen, predicted
):
    files = [
        {
            "file_path": f"r/{new_name}/rules.json",
            "modified_at": modified_at,
            "file_text": json.dumps(
                [{"oldColumnName": old_name, "newColumnName": new_name}]
            ),
        }
        for old_name, new_name, modified_at in (
            ("Visit", "visit", first_seen),
            ("", "blank", LATE),
        )
    ]
    result_df = label_mapping_model(spark, write_tables(tmp_path, landing_files=files))
    assert set(collect_multiset(result_df, "predicted_name")) == {(predicted,)}


def within_cluster_sse(points, cluster_ids):
    clusters = (points[cluster_ids == cluster_id] for cluster_id in set(cluster_ids))
    return sum(np.square(cluster - cluster.mean(axis=0)).sum() for cluster in clusters)


def run_clustering(spark, tables_dir):
    result_pdf = assay_profile_clusters(spark, tables_dir).toPandas()
    return (
        np.log1p(result_pdf[list(CELL_MARKERS)].to_numpy()),
        result_pdf.cluster_id.to_numpy(),
    )


def test_cluster_sse_is_within_one_percent_of_best_local_kmeans_run(spark):
    points, cluster_ids = run_clustering(spark, get_sample_tables_dir("sf0.01"))
    rng, sse_per_run = np.random.default_rng(0), []
    for _ in range(30):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(30):
            assignments = (
                np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)
            )
            centroids = np.array(
                [points[assignments == i].mean(axis=0) for i in set(assignments)]
            )
        sse_per_run.append(within_cluster_sse(points, assignments))
    assert set(cluster_ids) == {0, 1, 2, 3}
    assert within_cluster_sse(points, cluster_ids) <= 1.01 * min(sse_per_run)


@pytest.mark.parametrize(
    "levels", [[], [3.0] * 3, [0.0, 9.0, 9.0], [0.0, 1.0, 2.0, 30.0, 50.0, 4e3, 1e300]]
)
def test_clustering_of_small_input_matches_brute_force_optimum(spark, tmp_path, levels):
    invalid_levels = [None, -1.0, float("nan"), float("inf")]
    rows = [
        {**dict.fromkeys(CELL_MARKERS, 1.0), "cd8": level}
        for level in [*levels, *invalid_levels]
    ]
    points, cluster_ids = run_clustering(
        spark, write_tables(tmp_path, assay_results=rows)
    )
    all_assignments = map(np.array, itertools.product(range(4), repeat=len(levels)))
    assert len(points) == len(levels) and len(set(cluster_ids)) == min(
        4, len(set(levels))
    )
    min_sse = min(
        within_cluster_sse(points, assignments) for assignments in all_assignments
    )
    assert within_cluster_sse(points, cluster_ids) == pytest.approx(min_sse)
