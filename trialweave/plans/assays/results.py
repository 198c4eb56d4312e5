"""Reshaping and summarizing a wide table with one column per assay."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    inline,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from trialweave.operators.joins import join_lookup
from trialweave.operators.ordering import add_running_aggregates, running_sum_before
from trialweave.operators.ranking import latest_per_key
from trialweave.operators.reshape import unpivot_non_null
from trialweave.workspace import materialize

# Columns that identify the tested sample. The assay columns follow them.
ID_COLUMNS = (
    "vendor_id",
    "study_id",
    "sample_id",
    "patient_id",
    "screening_id",
    "protocol_site",
    "visit_code",
)

CELL_MARKERS = ("cd3", "cd4", "cd8", "cd20", "cd68")
NUMERIC_ASSAYS = (
    *CELL_MARKERS,
    "foxp3",
    "ki67",
    "granzyme_b",
    "tumor_pct",
    "necrosis_pct",
    "h_score",
    "rna_yield",
)

SCREENING_VISIT = "SCR"

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def unpivot_assays(
    results: DataFrame,
    id_cols: Sequence[str] = ID_COLUMNS,
    first_assay: int | None = None,
) -> DataFrame:
    """Unpivot to one row per result, keeping one row for each sample with no results.

    The assay columns start at the 0-based index ``first_assay``; by default they follow the ID
    columns.
    """
    assays = results.columns[len(id_cols) if first_assay is None else first_assay :]
    return unpivot_non_null(results, id_cols, assays, "assay", "assay_result")


def is_finite(value: Column) -> Column:
    """Return whether a number is neither NaN nor infinite. In Spark, NaN is greater than infinity."""
    return F.abs(value) < float("inf")


def unpivot_numeric_assays(results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot the numeric assays to ``assay`` and ``value`` columns, keeping only finite values."""
    values = results.unpivot(list(keys), list(NUMERIC_ASSAYS), "assay", "value")
    return values.filter(is_finite(col("value")))


def estimate_quantiles(results: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentile of each study's assays from mergeable sketches."""
    estimates = percentile_approx(
        "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        unpivot_numeric_assays(results, ["study_id"])
        .groupBy("study_id", "assay")
        .agg(
            F.count("*").alias("results"),
            *[estimates[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )


def summarize_by_arm(results: DataFrame, enrolled: DataFrame) -> DataFrame:
    """Summarize each assay by study, arm and visit, after removing duplicate rows.

    The median is exact. Spark's built-in median would collect a group's values in one task, so
    this selects the middle values using a cumulative count over the distinct values instead.
    """
    subject_keys = ["study_id", "screening_id"]
    records = enrolled.select(
        "study_id", "screening_number", "patient_rec_id", "arm_name"
    )
    arms = latest_per_key(
        records.toDF(*subject_keys, "record", "arm_name"), subject_keys, ["record"]
    )
    visit_keys = ["study_id", "arm_name", "visit_code"]
    group_keys = [*visit_keys, "assay"]
    value = col("value")
    count = col("count")
    values = unpivot_numeric_assays(
        join_lookup(results.distinct(), arms, subject_keys), visit_keys
    )
    value_counts = materialize(values.groupBy(*group_keys, value).count())
    group_stats = value_counts.groupBy(*group_keys).agg(
        F.sum(count).alias("results"),
        (F.sum(value * count) / F.sum(count)).alias("mean_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    ranked = add_running_aggregates(
        value_counts, group_keys, [value], below=running_sum_before(count)
    )
    count_below = col("below")
    return (
        join_lookup(ranked, group_stats, group_keys, "inner", match_nulls=True)
        .filter(col("results").between(2 * count_below, 2 * (count_below + count)))
        .groupBy(*group_stats.columns)
        .agg(avg(value).alias("median_value"))
        .select(
            *group_keys,
            "results",
            "mean_value",
            "median_value",
            "min_value",
            "max_value",
        )
    )


def change_from_baseline(results: DataFrame) -> DataFrame:
    """Compare each subject's mean level per later visit and assay with the screening baseline."""
    visit_keys = ["study_id", "screening_id", "visit_code"]
    means = [
        avg(when(is_finite(col(assay)), col(assay))).alias(assay)
        for assay in NUMERIC_ASSAYS
    ]
    deduplicated = results.dropna(subset=visit_keys).distinct()
    levels = deduplicated.groupBy(*visit_keys).agg(struct(*means).alias("levels"))
    is_screening = col("visit_code") == SCREENING_VISIT
    baselines = levels.filter(is_screening).select(
        "study_id", "screening_id", col("levels").alias("baselines")
    )
    assay_structs = [
        struct(
            lit(assay).alias("assay"),
            col(f"baselines.{assay}").alias("baseline_level"),
            col(f"levels.{assay}").alias("visit_level"),
        )
        for assay in NUMERIC_ASSAYS
    ]
    return (
        join_lookup(
            levels.filter(~is_screening), baselines, ["study_id", "screening_id"]
        )
        .select(*visit_keys, inline(array(*assay_structs)))
        .dropna(subset="visit_level")
        .withColumn("fold_change", try_divide("visit_level", "baseline_level"))
    )
