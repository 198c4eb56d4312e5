"""Per-study extracts and summaries published from lab files."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from trialweave.functions.paths import file_name
from trialweave.sinks.exports import StudyExtractStore, is_fresh
from trialweave.sources.vendor_files import (
    clean_containers,
    get_current_files,
    get_distinct_files,
    filter_rows_by_files,
)


def build_container_extract(lab_rows: DataFrame) -> DataFrame:
    """Clean raw lab rows and select the columns published to study teams."""
    return clean_containers(lab_rows).select(
        "study_id",
        file_name("file_path").alias("file_name"),
        "specimen_id",
        "screening_number",
        "specimen_status",
    )


def summarize_statuses(lab_rows: DataFrame, *, refreshed: bool) -> DataFrame:
    """Count raw lab rows by study and cleaned status. Expects one file per study."""
    status_counts = (
        clean_containers(lab_rows)
        .groupBy("study_id", "file_path", "specimen_status")
        .count()
    )
    return status_counts.select(
        "study_id",
        "specimen_status",
        col("count").alias("containers"),
        "file_path",
        lit(refreshed).alias("refreshed"),
    )


def republish_fresh_summaries(
    lab_rows: DataFrame, summary_store: StudyExtractStore, run_date: date
) -> None:
    """Overwrite the summary of each study whose current file arrived on the run date.

    Other studies keep their last good summary, because their upstream job has not run.
    """
    fresh_files = get_current_files(get_distinct_files(lab_rows)).filter(
        is_fresh("file_modified", run_date)
    )
    summary_store.publish(
        summarize_statuses(filter_rows_by_files(lab_rows, fresh_files), refreshed=True)
    )
