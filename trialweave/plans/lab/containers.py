"""Projections and aggregations of cleaned lab rows."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    greatest,
    lead,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    trunc,
    when,
)

from trialweave.functions.specimens import (
    CLASS_CODES,
    class_code,
    decode_specimen_type,
    decode_timepoint,
)
from trialweave.functions.text import zero_pad
from trialweave.operators.columns import keep_columns
from trialweave.operators.reshape import add_subtotals
from trialweave.sources.vendor_files import LAB_LAYOUT

# Specimen ids are unique only within a study.
SPECIMEN_KEYS = ["study_id", "specimen_id"]

REJECTED = "Rejected"

# Maps each dosing timepoint to its report column.
TIMEPOINT_COLUMNS = {
    "PREDOSE": "predose",
    "EOI": "end_of_infusion",
    "2HR": "hour_2",
    "24HR": "hour_24",
}

# Sketches with 2**14 entries are exact up to that cardinality, with about 0.8% error beyond it.
_SKETCH_BITS = 14


def build_container_listing(containers: DataFrame) -> DataFrame:
    """Select the vendor's columns plus the source file, padded container number and specimen id."""
    padded = containers.withColumn(
        "container_number_padded", zero_pad("container_number")
    )
    extra_columns = ["file_name", "file_date", "container_number_padded", "specimen_id"]
    return keep_columns(padded, ["study_id", *LAB_LAYOUT.columns, *extra_columns])


def decode_classes(containers: DataFrame) -> DataFrame:
    """Add each container's ``class_code``, ``specimen_type`` and ``timepoint``."""
    return containers.withColumn(
        "class_code", class_code("specimen_class")
    ).withColumns(
        {
            "specimen_type": decode_specimen_type("class_code"),
            "timepoint": decode_timepoint("class_code"),
        }
    )


def count_timepoints(containers: DataFrame) -> DataFrame:
    """Count each visit's received, non-rejected specimens per timepoint and flag completeness."""
    group_keys = ["study_id", "screening_number", "visit_code", "specimen_type"]
    timepoint = col("timepoint")
    is_usable = col("receipt_date").isNotNull() & ~col("specimen_status").eqNullSafe(
        REJECTED
    )
    counts = (
        decode_classes(containers)
        .dropna(subset=["screening_number", "visit_code", "specimen_id"])
        .filter(timepoint.isin(*TIMEPOINT_COLUMNS))
        .select(
            *group_keys,
            timepoint,
            when(is_usable, col("specimen_id")).alias("usable_id")
        )
        .distinct()
        .groupBy(*group_keys)
        .agg(
            *[
                count(when(timepoint == timepoint_code, col("usable_id"))).alias(name)
                for timepoint_code, name in TIMEPOINT_COLUMNS.items()
            ]
        )
    )
    completeness_checks = [
        (col("specimen_type") != specimen_type)
        | (col(TIMEPOINT_COLUMNS[required_timepoint]) > 0)
        for specimen_type, required_timepoint in sorted(set(CLASS_CODES.values()))
        if required_timepoint
    ]
    return counts.withColumn("is_complete", reduce(and_, completeness_checks))


def compute_weekly_backlog(containers: DataFrame) -> DataFrame:
    """Compute each study's weekly receipts, shipments and backlog, including inactive weeks."""
    specimens = (
        containers.dropna(subset="specimen_id")
        .groupBy(*SPECIMEN_KEYS)
        .agg(
            F.min("receipt_date").alias("received"),
            F.min("shipped_time").cast("date").alias("shipped"),
        )
        .dropna(subset="received")
    )
    # Clamp a shipment dated before its receipt to the receipt date.
    ship_date = when(col("shipped").isNotNull(), greatest("shipped", "received"))
    weekly_counts = (
        specimens.withColumn("shipped", ship_date)
        .unpivot("study_id", ["received", "shipped"], "event", "day")
        .dropna(subset="day")
        .groupBy("study_id", trunc("day", "week").alias("week"))
        .agg(
            *[
                count_if(col("event") == name).alias(name)
                for name in ("received", "shipped")
            ]
        )
    )
    # Each study now has at most one row per week, so the window partitions stay small.
    week_window = Window.partitionBy("study_id").orderBy("week")
    last_gap_week = coalesce(date_sub(lead("week").over(week_window), 7), "week")
    backlog = F.sum(col("received") - col("shipped")).over(week_window)
    week_starts = sequence("week", "last_quiet_week", expr("INTERVAL 7 DAYS"))
    is_gap_week = col("week_start") != col("week")
    return (
        weekly_counts.withColumns(
            {"last_quiet_week": last_gap_week, "not_shipped": backlog}
        )
        .withColumn("week_start", explode(week_starts))
        .select(
            "study_id",
            "week_start",
            when(is_gap_week, 0).otherwise(col("received")).alias("received"),
            when(is_gap_week, 0).otherwise(col("shipped")).alias("shipped"),
            "not_shipped",
        )
    )


def estimate_distinct_counts(containers: DataFrame) -> DataFrame:
    """Estimate distinct subjects, kits and specimens per study and overall (null ``study_id``).

    Theta sketches keep a study's smallest hashes, so estimates are unaffected by duplicates or row
    order. Studies share no ids, so the overall totals are sums of the per-study estimates.
    """
    id_columns = {
        "subjects": "screening_number",
        "kits": "accession_number",
        "specimens": "specimen_id",
    }
    estimates = [
        theta_sketch_estimate(theta_sketch_agg(column, _SKETCH_BITS)).alias(name)
        for name, column in id_columns.items()
    ]
    counts = containers.groupBy("study_id").agg(
        count("*").alias("row_count"), *estimates
    )
    return add_subtotals(counts, ["study_id"]).drop("summed_over")
