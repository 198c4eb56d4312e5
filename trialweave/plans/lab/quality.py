"""Data quality checks for lab files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_size,
    col,
    count,
    count_if,
    greatest,
    lit,
    when,
)

from trialweave.functions.text import is_present
from trialweave.operators.joins import join_lookup
from trialweave.session import UNSORTED_WRITE_SETTINGS, session_settings
from trialweave.sinks.versioned import replace_table
from trialweave.sources.vendor_files import LAB_LAYOUT, build_raw_specimen_id
from trialweave.workspace import materialize

FAULTS = (
    "no_specimen_id",
    "shared_specimen_id",
    "no_screening_number",
    "unknown_subject",
    "unreadable_date",
    "received_before_collected",
)


def flag_quality_issues(lab_rows: DataFrame, enrolled_subjects: DataFrame) -> DataFrame:
    """Add a ``faults`` array of failed checks to each raw row. Expects one file per study."""
    date_cols = LAB_LAYOUT.date_columns
    df = lab_rows.withColumns(
        {
            "_specimen": build_raw_specimen_id(),
            "_subject": LAB_LAYOUT.cleaned["screening_number"],
            **{f"_{name}": LAB_LAYOUT.cleaned[name] for name in date_cols},
        }
    )
    specimen_keys = ["study_id", "_specimen"]
    subject_keys = ["study_id", "_subject"]
    lab_subjects = df.select(*subject_keys).distinct().dropna(subset="_subject")
    known_subjects = enrolled_subjects.select("study_id", "screening_number").toDF(
        *subject_keys
    )
    # Materialize the invalid IDs so their size is known; if small, the joins avoid a shuffle.
    duplicate_ids = materialize(
        df.groupBy(*specimen_keys).count().filter(col("count") > 1)
    )
    unknown_subjects = join_lookup(
        lab_subjects, known_subjects, subject_keys, "left_anti"
    ).withColumn("_unknown", lit(True))
    unknown_subjects = materialize(unknown_subjects)
    date_parse_failures = [
        is_present(name) & col(f"_{name}").isNull() for name in date_cols
    ]
    checks = {
        "no_specimen_id": col("_specimen").isNull(),
        "shared_specimen_id": col("count").isNotNull(),
        "no_screening_number": col("_subject").isNull(),
        "unknown_subject": col("_unknown").isNotNull(),
        "unreadable_date": greatest(*date_parse_failures),
        "received_before_collected": col("_receipt_date") < col("_collection_date"),
    }
    failed_checks = array_compact(array(*[when(checks[name], name) for name in FAULTS]))
    df = join_lookup(
        join_lookup(df, duplicate_ids, specimen_keys),
        unknown_subjects,
        subject_keys,
        match_nulls=True,
    )
    return df.select(*lab_rows.columns, failed_checks.alias("faults"))


def quarantine_invalid_rows(flagged_rows: DataFrame, location: str) -> DataFrame:
    """Store the rows in the folders ``verdict=passed`` and ``verdict=quarantined``; read both back.

    One write makes both, so that together they always hold every row once.
    """
    verdict = when(array_size("faults") == 0, "passed").otherwise("quarantined")
    with session_settings(flagged_rows.sparkSession, UNSORTED_WRITE_SETTINGS):
        return replace_table(
            flagged_rows.withColumn("verdict", verdict), location, ["verdict"]
        )


def count_quality_issues(flagged_rows: DataFrame) -> DataFrame:
    """Count total rows, failures per check and passing rows for each study."""
    return flagged_rows.groupBy("study_id").agg(
        count("*").alias("total_rows"),
        *[count_if(array_contains("faults", name)).alias(name) for name in FAULTS],
        count_if(array_size("faults") == 0).alias("passing_rows"),
    )
