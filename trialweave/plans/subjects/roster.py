"""Build study rosters of subjects and their visits."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    get,
    lit,
    try_divide,
    when,
)

from trialweave.functions.visits import RANDOMIZATION_VISIT, SCREEN_FAILURE
from trialweave.operators.joins import skew_outer_join
from trialweave.operators.ordering import row_number_in_group, add_running_aggregates
from trialweave.operators.reshape import add_subtotals, union_tables

# Screening numbers are scoped to a study, so the key includes the study ID.
SUBJECT_KEYS = ["study_id", "screening_number"]


def get_enrolled_subjects(studies: DataFrame, subjects: DataFrame) -> DataFrame:
    """Join subject records to their study, dropping those with no matching study."""
    return subjects.join(studies, "study_rec_id")


def build_study_roster(studies: DataFrame, subjects: DataFrame) -> DataFrame:
    """Return every study with its subject records; a study with no subjects appears once.

    Avoids a left join from studies, which would shuffle all subjects on a low-cardinality key.
    """
    referenced_study_keys = subjects.select("study_rec_id").distinct()
    studies_without_subjects = studies.join(
        referenced_study_keys, "study_rec_id", "left_anti"
    )
    return union_tables(
        get_enrolled_subjects(studies, subjects), studies_without_subjects
    )


def join_roster_visits(
    studies: DataFrame, subjects: DataFrame, visits: DataFrame
) -> DataFrame:
    """Left-join visits to the roster; a subject with no visits gets one row of null visit columns."""
    roster = build_study_roster(studies, subjects).select(
        *SUBJECT_KEYS, "patient_rec_id"
    )
    visits = visits.withColumnRenamed("patient_rec_id", "visitor")
    return skew_outer_join(
        roster, visits, ["patient_rec_id"], ["visitor"], "left"
    ).drop("visitor")


def number_visits(
    studies: DataFrame, subjects: DataFrame, visits: DataFrame
) -> DataFrame:
    """Number each study's roster visits by screening number, date and name, nulls first."""
    sort_cols = ["screening_number", "visit_date", "visit_name"]
    numbered = add_running_aggregates(
        join_roster_visits(studies, subjects, visits),
        ["study_id"],
        [*sort_cols, "patient_rec_id", "visit_id"],
        row_position=row_number_in_group(),
    )
    return numbered.select(
        "study_id", "row_position", "screening_number", "visit_name", "visit_date"
    )


def summarize_enrollment(
    studies: DataFrame, subjects: DataFrame, visits: DataFrame
) -> DataFrame:
    """Count subject records by screening outcome per site, country, study and overall."""
    visit_name = col("visit_name")
    outcomes = visits.groupBy("patient_rec_id").agg(
        when(bool_or(visit_name == RANDOMIZATION_VISIT), "randomized")
        .when(bool_or(visit_name == SCREEN_FAILURE), "screen_failed")
        .otherwise("in_screening")
        .alias("outcome")
    )
    site_keys = ["study_id", "site_country", "site_number"]
    outcome = col("outcome")
    counts = (
        get_enrolled_subjects(studies, subjects)
        .join(outcomes, "patient_rec_id", "left")
        .groupBy(*site_keys)
        .agg(
            count("*").alias("subject_records"),
            count_if(outcome == "randomized").alias("randomized"),
            count_if(outcome == "screen_failed").alias("screen_failed"),
            count_if(outcome.isNull()).alias("without_visits"),
        )
    )
    summary_level = get(lit(["site", "country", "study", "total"]), "summed_over")
    completed_screenings = col("screen_failed") + col("randomized")
    return add_subtotals(counts, site_keys).select(
        summary_level.alias("summary_level"),
        *counts.columns,
        try_divide("screen_failed", completed_screenings).alias("failure_rate"),
    )
