"""Transformations on slide database scans. A glass slide, keyed by barcode, may have many scans."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from trialweave.functions.dates import seconds_between
from trialweave.functions.paths import file_extension
from trialweave.functions.slides import study_label, viewer_url
from trialweave.operators.joins import join_lookup
from trialweave.operators.ordering import (
    running_max_before,
    row_number_in_group,
    add_running_aggregates,
)
from trialweave.operators.ranking import latest_per_key
from trialweave.workspace import materialize


def filter_library_scans(slides: DataFrame, prefix: str) -> DataFrame:
    """Return the scans that have a barcode and a path starting with the library's ``prefix``."""
    return slides.filter(
        col("barcode").isNotNull() & col("file_path").startswith(prefix)
    )


def get_last_registered_scans(scans: DataFrame) -> DataFrame:
    """Return each barcode's highest-id scan, which may not be the newest if registered late."""
    return latest_per_key(scans, ["barcode"], ["slide_id"])


def enrich_scans(scans: DataFrame, viewer_base_url: str) -> DataFrame:
    """Add each scan's ``study_label``, ``file_extension`` and ``viewer_url``."""
    return scans.withColumns(
        {
            "study_label": study_label("request_id"),
            "file_extension": file_extension("file_path"),
            "viewer_url": viewer_url("file_path", viewer_base_url),
        }
    )


def filter_recent_scans(
    scans: DataFrame, run_date: date, lookback_days: int
) -> DataFrame:
    """Return the scans taken since midnight ``lookback_days`` before the run date."""
    cutoff = lit(run_date - timedelta(days=lookback_days)).cast("timestamp_ntz")
    return scans.filter(col("scan_date") >= cutoff)


def build_rescan_history(scans: DataFrame) -> DataFrame:
    """Number each rescanned slide's scans chronologically and flag the latest by time and by id."""
    scans = scans.select("slide_id", "barcode", "scan_date")
    rescanned = (
        scans.groupBy("barcode")
        .agg(count("*").alias("scans"), F.max("slide_id").alias("last_id"))
        .filter(col("scans") > 1)
    )
    numbered = add_running_aggregates(
        join_lookup(scans, rescanned, ["barcode"], "inner"),
        ["barcode"],
        ["scan_date", "slide_id"],
        scan_number=row_number_in_group(),
        previous_scan=running_max_before("scan_date"),
    )
    return numbered.select(
        *scans.columns,
        "scan_number",
        seconds_between("previous_scan", "scan_date").alias("seconds_since_previous"),
        (col("scan_number") == col("scans")).alias("is_latest_by_time"),
        (col("slide_id") == col("last_id")).alias("is_latest_by_id"),
    )


def find_missing_tissues(scans: DataFrame) -> DataFrame:
    """Find animals missing a slide for a tissue that over half the animals in their request have.

    This threshold bounds the join of animals to expected tissues at fewer than twice as many rows
    as there are slides.
    """
    slide_keys = ["request_id", "animal", "tissue_type_name"]
    latest = get_last_registered_scans(scans.select("barcode", "slide_id", *slide_keys))
    scanned = materialize(latest.select(*slide_keys).dropna().distinct())
    animals = scanned.select("request_id", "animal").distinct()
    animal_counts = animals.groupBy("request_id").agg(count("*").alias("animals"))
    tissue_counts = scanned.groupBy("request_id", "tissue_type_name").agg(
        count("*").alias("animals_with_tissue")
    )
    expected_tissues = join_lookup(
        tissue_counts, animal_counts, ["request_id"], "inner"
    ).filter(2 * col("animals_with_tissue") > col("animals"))
    expected_slides = join_lookup(animals, expected_tissues, ["request_id"], "inner")
    return expected_slides.join(scanned, slide_keys, "left_anti").select(
        *slide_keys, "animals", "animals_with_tissue"
    )
