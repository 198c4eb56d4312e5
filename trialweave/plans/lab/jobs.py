"""Jobs that process the central lab's files.

``tables`` is the directory of input tables. Jobs that write data do so under ``output``, which
defaults to a new directory in the cluster's shared storage.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trialweave.plans.lab import containers, history, publishing, quality, rejection
from trialweave.plans.subjects.roster import get_enrolled_subjects
from trialweave.settings import ACTIVE_STUDIES, RUN_DATE, TRAINING_CUTOFF
from trialweave.sinks.exports import StudyExtractStore
from trialweave.sinks.retention import Retention
from trialweave.sources.tables import read_table, read_tables
from trialweave.sources.vendor_files import (
    LAB_LAYOUT,
    clean_containers,
    read_current_containers,
    get_current_files,
    get_current_rows,
    get_distinct_files,
    get_earliest_files,
    read_latest_files,
    filter_rows_by_files,
)
from trialweave.workspace import materialize, new_scratch_path


def lab_container_load(
    spark: SparkSession,
    tables: str,
    *,
    folders: Mapping[str, str] | None = None,
    labels: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load and clean each study's latest lab file, adding specimen ids and the source file.

    ``folders`` maps study ids to dataset folders. If given, their latest CSV files are read instead
    of the table. ``labels`` maps the vendor's header labels to column names.
    """
    if folders is None:
        lab_rows = get_current_rows(read_table(spark, tables, "lab_containers"))
    else:
        lab_rows = read_latest_files(spark, folders, LAB_LAYOUT, labels)
    return containers.build_container_listing(clean_containers(lab_rows))


def specimen_class_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Decode each container's class into its specimen type and dosing timepoint."""
    decoded = containers.decode_classes(read_current_containers(spark, tables))
    return decoded.select(
        *containers.SPECIMEN_KEYS, "class_code", "specimen_type", "timepoint"
    )


def timepoint_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """Report which dosing timepoints of each visit have a usable serum or plasma container."""
    return containers.count_timepoints(read_current_containers(spark, tables))


def lab_weekly_backlog(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the weekly backlog of containers that the lab has received but not yet shipped."""
    return containers.compute_weekly_backlog(read_current_containers(spark, tables))


def approx_specimen_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct subjects, kits and specimens per study across all historical lab files."""
    return containers.estimate_distinct_counts(
        clean_containers(read_table(spark, tables, "lab_containers"))
    )


def lab_snapshot_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Report which containers were added, removed or changed in each study's latest lab file."""
    return history.diff_latest_snapshots(read_table(spark, tables, "lab_containers"))


def lab_container_upsert(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    keep_versions: int | None = None,
) -> DataFrame:
    """Upsert successive lab files into the container registry, flagging withdrawn containers.

    Files are committed in three batches (earliest, intermediate, current), so an interrupted
    backfill resumes from its last commit. Files already merged into ``output`` are skipped. If
    ``keep_versions`` is set, older versions written by this application are deleted.
    """
    lab_rows = read_table(spark, tables, "lab_containers")
    location = output or new_scratch_path(spark, "containers")
    registry = history.ContainerRegistry(
        spark, location, Retention.keeping(keep_versions)
    )
    files = materialize(get_distinct_files(lab_rows))
    for batch in (
        get_earliest_files(files),
        files.subtract(get_current_files(files)),
        files,
    ):
        registry.merge(lab_rows, batch)
    return registry.containers()


def lab_quality_report(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Validate each study's latest lab file, quarantine invalid rows and count quality issues."""
    flagged_rows = quality.flag_quality_issues(
        get_current_rows(read_table(spark, tables, "lab_containers")),
        get_enrolled_subjects(*read_tables(spark, tables, "studies", "subjects")),
    )
    stored_rows = quality.quarantine_invalid_rows(
        flagged_rows, output or new_scratch_path(spark, "checked-lab-rows")
    )
    return quality.count_quality_issues(stored_rows)


def freshness_gated_publish(
    spark: SparkSession,
    tables: str,
    *,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Republish a study's lab summary only if its latest file arrived on the run date.

    A study with no summary is first initialized from its earliest file. Returns the summaries of
    all studies.
    """
    lab_rows = read_table(spark, tables, "lab_containers")
    store = StudyExtractStore(spark, output or new_scratch_path(spark, "lab-summaries"))
    initial_files = store.unpublished(get_earliest_files(get_distinct_files(lab_rows)))
    initial_summaries = publishing.summarize_statuses(
        filter_rows_by_files(lab_rows, initial_files), refreshed=False
    )
    store.publish(initial_summaries)
    publishing.republish_fresh_summaries(lab_rows, store, run_date)
    return store.read(initial_summaries.schema).drop("extract_study")


def study_extract_refresh(
    spark: SparkSession,
    tables: str,
    *,
    study_ids: Sequence[str] = ACTIVE_STUDIES,
    output: str | None = None,
) -> DataFrame:
    """Overwrite the extracts of ``study_ids`` from their current files, leaving others unchanged.

    A study with no extract is first initialized from its earliest file. Returns the extracts of
    all studies.
    """
    lab_rows = read_table(spark, tables, "lab_containers")
    store = StudyExtractStore(
        spark, output or new_scratch_path(spark, "study-extracts")
    )
    initial_files = store.unpublished(get_earliest_files(get_distinct_files(lab_rows)))
    store.publish(
        publishing.build_container_extract(
            filter_rows_by_files(lab_rows, initial_files)
        )
    )
    selected_rows = read_table(spark, tables, "lab_containers", study_ids)
    refreshed_extract = publishing.build_container_extract(
        get_current_rows(selected_rows)
    )
    store.publish(refreshed_extract)
    return store.read(refreshed_extract.schema).drop("study_id")


def specimen_rejection_model(
    spark: SparkSession, tables: str, *, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Score rejection risk by transit and class for containers received on or after ``cutoff``."""
    return rejection.score_rejection_risk(
        read_current_containers(spark, tables), cutoff
    )
