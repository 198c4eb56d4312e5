"""Manifests listing the current input files for downstream jobs."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, regexp_extract, substring_index

from trialweave.functions.base import map_lookup
from trialweave.functions.paths import file_name
from trialweave.operators.ranking import latest_per_key
from trialweave.operators.reshape import union_tables
from trialweave.sinks.exports import export_csv, is_fresh
from trialweave.sources.landing import SNAPSHOT_ORDER, snapshots
from trialweave.workspace import materialize

# Each feed's file name stem in the landing zone, mapped to the vendor's original name template.
FILENAME_TEMPLATES = {
    "cytokine": "il6_<DATE> or il-6_<DATE>",
    "idmap": "pt-id_<DATE>",
    "reaction": "irr_<DATE>",
    "dosing": "dose_<DATE>",
}

# The marker file that each consumer's job touches on completion.
MARKER_FILES = {"cytokine": "status/cytokine.done", "flow": "status/flow.done"}

MANIFEST_COLUMNS = ("file_path", "file_name", "original_name")


def last_of_each_stem(matched: DataFrame) -> DataFrame:
    """Return the file whose path sorts last for each stem."""
    return latest_per_key(matched, ["stem"], ["file_path"])


def all_but_the_cytokine_file(matched: DataFrame) -> DataFrame:
    """Return all files except the cytokine file whose path sorts last."""
    cytokine_file = last_of_each_stem(matched.filter(col("stem") == "cytokine"))
    return matched.join(cytokine_file.select("file_path"), "file_path", "left_anti")


# Maps each consumer to the function that selects its inputs from the matched files.
ROUTES = {"cytokine": last_of_each_stem, "flow": all_but_the_cytokine_file}


def match_templates(
    landing: DataFrame,
    templates: Mapping[str, str],
    dataset_roots: Sequence[str] | None = None,
) -> DataFrame:
    """Return current snapshots named ``<stem>_<eight digits>.csv`` whose stem is in ``templates``.

    If ``dataset_roots`` is set, only those top-level directories are included.
    """
    files = snapshots(landing.select(*SNAPSHOT_ORDER))
    if dataset_roots is not None:
        files = files.filter(
            substring_index("file_path", "/", 1).isin(list(dataset_roots))
        )
    return (
        latest_per_key(files, ["dataset"], SNAPSHOT_ORDER)
        .select("file_path", file_name("file_path").alias("file_name"))
        .withColumn("stem", regexp_extract("file_name", r"\A(.+)_\d{8}\.csv\z", 1))
        .withColumn("original_name", map_lookup("stem", templates))
        .dropna()
    )


def write_manifests(
    landing: DataFrame,
    matched: DataFrame,
    markers: Mapping[str, str],
    run_date: date,
    location: str,
) -> DataFrame:
    """Overwrite ``<location>/<consumer>`` for each consumer whose marker changed on the run date.

    Other manifests are left unchanged, so they still describe the consumer's last successful run.
    Returns every consumer's files, with a ``written`` flag showing if its manifest was updated.
    """
    is_marker = col("file_path").isin(list(markers.values()))
    fresh_markers = landing.filter(
        is_marker & is_fresh("modified_at", run_date)
    ).select("file_path")
    fresh_marker_paths = {row.file_path for row in fresh_markers.collect()}
    matched = materialize(matched)
    manifests = []
    for consumer, select_files in ROUTES.items():
        files = select_files(matched).select(*MANIFEST_COLUMNS)
        should_write = markers.get(consumer) in fresh_marker_paths
        if should_write:
            export_csv(files, f"{location}/{consumer}")
        manifest_name = lit(consumer).alias("manifest")
        manifests.append(
            files.select(
                manifest_name, *MANIFEST_COLUMNS, lit(should_write).alias("written")
            )
        )
    return union_tables(*manifests)
