"""Jobs that process biorepository samples.

``tables`` is the directory containing the input tables. Jobs that write data do so under
``output``, which defaults to a new directory in the cluster's shared scratch space.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trialweave.plans.specimens import (
    ancestry,
    lineage,
    picking,
    reconciliation,
    recovery,
)
from trialweave.plans.subjects.exports import extract_recorded_statuses
from trialweave.plans.subjects.roster import get_enrolled_subjects
from trialweave.settings import RUN_DATE
from trialweave.sources.tables import read_table, read_tables
from trialweave.sources.vendor_files import (
    SAMPLE_LAYOUT,
    read_current_containers,
    get_current_rows,
    read_current_samples,
    read_latest_files,
)
from trialweave.workspace import new_scratch_path


def sample_list_load(
    spark: SparkSession,
    tables: str,
    *,
    folders: Mapping[str, str] | None = None,
    labels: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load and clean each study's latest sample list, including source file metadata.

    If ``folders`` (study id to dataset folder) is given, read the latest CSV files from those
    folders instead of the table. ``labels`` maps the vendor's header labels to column names.
    """
    if folders is None:
        raw_samples = get_current_rows(read_table(spark, tables, "repo_samples"))
    else:
        raw_samples = read_latest_files(spark, folders, SAMPLE_LAYOUT, labels)
    return lineage.select_sample_list(SAMPLE_LAYOUT.clean(raw_samples))


def specimen_lineage(
    spark: SparkSession,
    tables: str,
    *,
    depths: Mapping[str, int] = lineage.MAX_DEPTH_BY_SAMPLE_TYPE,
) -> DataFrame:
    """Flatten aliquot trees into one row per path, up to each sample type's maximum depth."""
    return lineage.flatten_lineage(read_current_samples(spark, tables), depths)


def lineage_exclusions(
    spark: SparkSession,
    tables: str,
    *,
    depths: Mapping[str, int] = lineage.MAX_DEPTH_BY_SAMPLE_TYPE,
) -> DataFrame:
    """List the samples excluded from the flattened lineage, with the reason for each."""
    return lineage.find_excluded_samples(read_current_samples(spark, tables), depths)


def aliquot_availability(spark: SparkSession, tables: str) -> DataFrame:
    """Count the leaf aliquots still available for testing, by study, sample type and freezer."""
    return lineage.count_available_aliquots(read_current_samples(spark, tables))


def lineage_full_depth(spark: SparkSession, tables: str) -> DataFrame:
    """Trace every sample back to its original specimen, at any depth and across sample types."""
    return ancestry.trace_to_roots(read_current_samples(spark, tables))


def lineage_cycles(spark: SparkSession, tables: str) -> DataFrame:
    """Find samples recorded as their own ancestors, so that the biorepository can correct them."""
    return ancestry.find_cycles(read_current_samples(spark, tables))


def consent_withdrawal_recall(spark: SparkSession, tables: str) -> DataFrame:
    """List all samples from subjects who withdrew consent, including unlabelled aliquots."""
    exports = read_tables(
        spark, tables, "studies", "source_subjects", "source_attributes"
    )
    return ancestry.build_recall_list(
        read_current_samples(spark, tables), extract_recorded_statuses(*exports)
    )


def testing_pick_list(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Select a stored tube per subject, visit and sample type, and write each study's pick list."""
    exports = read_tables(
        spark, tables, "studies", "source_subjects", "source_attributes"
    )
    containers, samples = _read_containers_and_samples(spark, tables)
    selected_tubes = picking.select_tubes(
        samples, containers, extract_recorded_statuses(*exports)
    )
    return picking.write_pick_lists(
        selected_tubes, output or new_scratch_path(spark, "pick-lists")
    )


def specimen_subject_recovery(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Recover the subject of specimens with no screening number and quarantine unresolved ones."""
    enrolled = get_enrolled_subjects(*read_tables(spark, tables, "studies", "subjects"))
    recovered = recovery.recover_subjects(
        *_read_containers_and_samples(spark, tables), enrolled
    )
    return recovery.write_partitioned_by_verdict(
        recovered, output or new_scratch_path(spark, "recovered")
    )


def specimen_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile lab containers with the biorepository's root samples, per specimen."""
    return reconciliation.reconcile_specimens(
        *_read_containers_and_samples(spark, tables)
    )


def visit_count_reconciliation(
    spark: SparkSession, tables: str, *, match_nulls: bool = True
) -> DataFrame:
    """Compare containers shipped with samples received, per subject and visit."""
    containers, samples = _read_containers_and_samples(spark, tables)
    return reconciliation.reconcile_visit_counts(
        containers, samples, match_nulls=match_nulls
    )


def overdue_shipments(
    spark: SparkSession, tables: str, *, run_date: date = RUN_DATE, grace_days: int = 14
) -> DataFrame:
    """List shipped containers that the biorepository has not registered after the grace period."""
    return reconciliation.find_overdue_shipments(
        *_read_containers_and_samples(spark, tables), run_date, grace_days
    )


def specimen_turnaround(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how long specimens take to reach the lab, leave it and reach the biorepository."""
    return reconciliation.summarize_turnaround(
        *_read_containers_and_samples(spark, tables)
    )


def barcode_typo_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """Suggest a matching lab specimen for each unmatched barcode that differs by a single typo."""
    return reconciliation.suggest_typo_fixes(
        *_read_containers_and_samples(spark, tables)
    )


def _read_containers_and_samples(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame]:
    return read_current_containers(spark, tables), read_current_samples(spark, tables)
