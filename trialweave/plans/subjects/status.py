"""Derive and validate subject status. Exports only record a status from randomization onward."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    row_number,
    when,
    zeroifnull,
)

from trialweave.functions.visits import (
    RANDOMIZATION_VISIT,
    latest_visit,
    visit_to_status,
)
from trialweave.operators.joins import join_lookup, skew_outer_join
from trialweave.operators.ranking import latest_per_key
from trialweave.plans.subjects.roster import (
    SUBJECT_KEYS,
    get_enrolled_subjects,
    build_study_roster,
)

# Default source name for a status that does not come from an export.
WAREHOUSE_SOURCE = "warehouse"

# Terminal statuses, after which a subject should have no further visits.
CONSENT_WITHDRAWN = "Consent Withdrawn"
FINAL_STATUSES = ("Completed", "Discontinued", CONSENT_WITHDRAWN)

STUDY_COLUMNS = ("study_id", "therapeutic_area", "full_title", "molecule_name")
SUBJECT_COLUMNS = (
    "screening_number",
    "patient_number",
    "arm_name",
    "cohort_name",
    "indication",
    "gender",
    "dob",
    "site_number",
    "site_name",
    "site_country",
    "principal_investigator",
)


def resolve_status(
    studies: DataFrame,
    subjects: DataFrame,
    visits: DataFrame,
    recorded: DataFrame,
    run_date: date,
) -> DataFrame:
    """Join the roster to every recorded status, falling back to the latest visit's implied status.

    A site transfer creates a second subject record, so visits are grouped by screening number. The
    warehouse is loaded overnight, so a missing export date defaults to the day before ``run_date``.
    """
    latest_visits = visits.groupBy("patient_rec_id").agg(latest_visit().alias("visit"))
    implied_statuses = (
        get_enrolled_subjects(studies, subjects)
        .join(latest_visits, "patient_rec_id", "left")
        .groupBy(*SUBJECT_KEYS)
        .agg(visit_to_status(F.max("visit")["visit_name"]).alias("implied_status"))
    )
    roster = join_lookup(
        build_study_roster(studies, subjects), implied_statuses, SUBJECT_KEYS
    )

    recorded_keys = [f"recorded_{key}" for key in SUBJECT_KEYS]
    recorded = recorded.withColumnsRenamed(dict(zip(SUBJECT_KEYS, recorded_keys)))
    return skew_outer_join(
        roster, recorded, SUBJECT_KEYS, recorded_keys, "left"
    ).select(
        *STUDY_COLUMNS,
        *SUBJECT_COLUMNS,
        coalesce("recorded_status", "implied_status").alias("subject_status"),
        coalesce("source_file_name", lit(WAREHOUSE_SOURCE)).alias("file_name"),
        coalesce("export_date", lit(run_date - timedelta(days=1))).alias("file_date"),
    )


def find_conflicts(
    studies: DataFrame, subjects: DataFrame, visits: DataFrame, recorded: DataFrame
) -> DataFrame:
    """Return subjects whose latest recorded status conflicts with their visits, with the reason."""
    latest_statuses = latest_per_key(
        recorded.dropna(subset="recorded_status").drop("source_file_name"),
        SUBJECT_KEYS,
        ["export_date", "recorded_status"],
    )
    visit_stats = visits.groupBy("patient_rec_id").agg(
        count_if(col("visit_name") == RANDOMIZATION_VISIT).alias("randomizations"),
        F.max("visit_date").alias("visit_date"),
    )
    visit_history = (
        get_enrolled_subjects(studies, subjects)
        .dropna(subset="screening_number")
        .join(visit_stats, "patient_rec_id", "left")
        .groupBy(*SUBJECT_KEYS)
        .agg(
            (zeroifnull(F.sum("randomizations")) > 0).alias("randomized"),
            F.max("visit_date").alias("last_visit_date"),
        )
    )
    status = col("recorded_status")
    is_randomized = col("randomized")
    has_visit_after_export = col("last_visit_date") > col("export_date")
    conflict = (
        when(is_randomized.isNull(), "unknown_subject")
        .when(status.isNotNull() & ~is_randomized, "not_randomized")
        .when(status.isNull() & is_randomized, "no_recorded_status")
        .when(status.isin(*FINAL_STATUSES) & has_visit_after_export, "visit_after_end")
    )
    return (
        latest_statuses.join(visit_history, SUBJECT_KEYS, "full")
        .select(
            *SUBJECT_KEYS,
            conflict.alias("conflict"),
            status,
            "export_date",
            "last_visit_date",
        )
        .dropna(subset="conflict")
    )


def build_status_periods(recorded: DataFrame) -> DataFrame:
    """Collapse each subject's consecutive exports with the same status into one validity period."""
    daily_statuses = (
        recorded.dropna(subset=["export_date", "recorded_status"])
        .groupBy(*SUBJECT_KEYS, "export_date")
        .agg(F.max("recorded_status").alias("subject_status"))
    )
    # With one row per subject and date, window partition size is bounded by the number of dates.
    subject_window = Window.partitionBy(*SUBJECT_KEYS)
    by_date = subject_window.orderBy("export_date")
    period_starts = daily_statuses.withColumns(
        {
            "continues": col("subject_status").eqNullSafe(
                lag("subject_status").over(by_date)
            ),
            "dates_before": row_number().over(by_date) - 1,
            "all_dates": count("*").over(subject_window),
        }
    ).filter(~col("continues"))
    end_offset = coalesce(lead("dates_before").over(by_date), "all_dates")
    return period_starts.select(
        *SUBJECT_KEYS,
        col("export_date").alias("valid_from"),
        lead("export_date").over(by_date).alias("valid_to"),
        "subject_status",
        (end_offset - col("dates_before")).alias("exports"),
    )
