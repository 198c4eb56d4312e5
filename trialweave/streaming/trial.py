"""Streaming queries over visits and lab records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from trialweave.functions.visits import latest_visit, visit_to_status
from trialweave.sources.vendor_files import clean_containers
from trialweave.streaming.runner import PersistedStream


def build_implied_status_stream(visits_df: DataFrame, location: str) -> PersistedStream:
    """Derive each subject record's status from its latest visit, regardless of arrival order."""
    status_df = (
        visits_df.groupBy("patient_rec_id")
        .agg(latest_visit().alias("latest"), count("*").alias("visit_count"))
        .select(
            "patient_rec_id",
            "latest.visit_id",
            "latest.visit_date",
            visit_to_status(col("latest.visit_name")).alias("implied_status"),
            "visit_count",
        )
    )
    return PersistedStream(status_df, location, keys=["patient_rec_id"])


def build_container_milestones_stream(
    lab_df: DataFrame, location: str
) -> PersistedStream:
    """Track when each container was first and last reported in each status across all lab files."""
    milestone_keys = ["study_id", "specimen_id", "specimen_status"]
    milestones_df = (
        clean_containers(lab_df)
        .dropna(subset=milestone_keys)
        .groupBy(*milestone_keys)
        .agg(
            F.min("file_modified").alias("first_reported"),
            F.max("file_modified").alias("last_reported"),
        )
    )
    return PersistedStream(milestones_df, location, keys=milestone_keys)
