"""Subject and visit jobs. ``tables`` is the directory containing the input tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trialweave.plans.subjects import crosschecks, exports, roster, schedule, status
from trialweave.settings import RUN_DATE
from trialweave.sources.tables import read_table, read_tables
from trialweave.sources.vendor_files import (
    read_current_containers,
    read_current_samples,
)


def subject_status(
    spark: SparkSession,
    tables: str,
    *,
    study_ids: Sequence[str] | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """List subjects with their recorded status, falling back to the latest visit's implied one."""
    studies = read_table(spark, tables, "studies", study_ids)
    lines, attributes = read_tables(
        spark, tables, "source_subjects", "source_attributes"
    )
    recorded_statuses = exports.extract_recorded_statuses(
        studies, lines, attributes, keep_repeats=True
    )
    subjects, visits = read_tables(spark, tables, "subjects", "visits")
    return status.resolve_status(studies, subjects, visits, recorded_statuses, run_date)


def subject_visits(
    spark: SparkSession, tables: str, *, study_ids: Sequence[str] | None = None
) -> DataFrame:
    """List each subject's visits in order, including subjects with no visits."""
    studies = read_table(spark, tables, "studies", study_ids)
    return roster.number_visits(
        studies, *read_tables(spark, tables, "subjects", "visits")
    )


def enrollment_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Count screened, screen-failed and randomized subjects per site, country and study."""
    return roster.summarize_enrollment(
        *read_tables(spark, tables, "studies", "subjects", "visits")
    )


def subject_attributes_wide(spark: SparkSession, tables: str) -> DataFrame:
    """Pivot the attributes of each clinical export line into columns."""
    lines, attributes = read_tables(
        spark, tables, "source_subjects", "source_attributes"
    )
    return exports.pivot_attributes(lines, attributes)


def subject_status_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Find subjects whose recorded status conflicts with their visits."""
    warehouse_dfs = read_tables(spark, tables, "studies", "subjects", "visits")
    return status.find_conflicts(*warehouse_dfs, _read_recorded_statuses(spark, tables))


def subject_status_history(spark: SparkSession, tables: str) -> DataFrame:
    """Build each subject's status validity periods from successive exports."""
    return status.build_status_periods(_read_recorded_statuses(spark, tables))


def subject_source_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Report which sources contain each screening number, exposing orphaned vendor records."""
    return crosschecks.compute_source_coverage(
        _read_enrolled_subjects(spark, tables),
        read_current_containers(spark, tables),
        read_current_samples(spark, tables),
        read_table(spark, tables, "assay_results"),
    )


def subject_identity_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Find conflicting screening-to-patient number mappings in warehouse, lab and biorepository."""
    return crosschecks.build_identity_groups(
        _read_enrolled_subjects(spark, tables),
        read_current_containers(spark, tables),
        read_current_samples(spark, tables),
    )


def visits_without_specimens(
    spark: SparkSession, tables: str, *, tolerance_days: int = 3
) -> DataFrame:
    """Find visits with no lab collection within ``tolerance_days``."""
    return crosschecks.find_visits_without_specimens(
        _read_enrolled_subjects(spark, tables),
        read_table(spark, tables, "visits"),
        read_current_containers(spark, tables),
        tolerance_days,
    )


def visit_schedule_adherence(
    spark: SparkSession,
    tables: str,
    *,
    run_date: date = RUN_DATE,
    weeks: Sequence[int] = schedule.PLANNED_WEEKS,
    window_days: int = 3,
) -> DataFrame:
    """Classify each planned visit as on time, early, late, missed or upcoming."""
    visits = read_table(spark, tables, "visits")
    return schedule.check_schedule_adherence(
        _read_enrolled_subjects(spark, tables), visits, run_date, weeks, window_days
    )


def _read_enrolled_subjects(spark: SparkSession, tables: str) -> DataFrame:
    return roster.get_enrolled_subjects(
        *read_tables(spark, tables, "studies", "subjects")
    )


def _read_recorded_statuses(spark: SparkSession, tables: str) -> DataFrame:
    inputs = read_tables(
        spark, tables, "studies", "source_subjects", "source_attributes"
    )
    return exports.extract_recorded_statuses(*inputs)
