"""Aliquot trees flattened for the dashboard, with a fixed number of levels per sample type."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count_distinct,
    lit,
    substring_index,
    when,
)

from trialweave.functions.base import map_lookup
from trialweave.operators.columns import keep_columns
from trialweave.operators.hierarchy import flatten_hierarchy
from trialweave.operators.joins import join_lookup
from trialweave.operators.reshape import union_tables
from trialweave.sources.vendor_files import SAMPLE_LAYOUT

# Maximum number of tree levels per sample type, including the root (the tube received).
MAX_DEPTH_BY_SAMPLE_TYPE = {
    "Nasal Swab": 3,
    "Serum": 2,
    "Bronchosorption": 2,
    "Blood": 1,
    "Epithelial Brushing": 1,
    "Urine": 1,
    "Endobronchial Biopsy": 1,
}

SAMPLE_LIST_COLUMNS = (*SAMPLE_LAYOUT.columns, "file_name", "file_date")

# Output columns for each aliquot on a path. The visit, subject and source file come from the root.
ALIQUOT_COLUMNS = (
    "sample_id",
    "barcode",
    "parent_barcode",
    "sample_type",
    "sample_status",
    "received_by",
    "received_date",
    "storage_location",
)


def select_sample_list(samples: DataFrame) -> DataFrame:
    """Select the study id, vendor columns and source file metadata."""
    return keep_columns(samples, ["study_id", *SAMPLE_LIST_COLUMNS])


def roots(samples: DataFrame) -> DataFrame:
    """Return the root samples: those received from the lab rather than split from a parent."""
    return samples.filter(col("parent_barcode").isNull())


def flatten_lineage(
    samples: DataFrame, depths: Mapping[str, int] = MAX_DEPTH_BY_SAMPLE_TYPE
) -> DataFrame:
    """Return one row per path from a root through same-type aliquots, up to the type's depth."""
    paths = flatten_hierarchy(
        select_sample_list(samples),
        node="barcode",
        parent="parent_barcode",
        within=["study_id", "sample_type"],
        levels=max(depths.values()),
        depth=map_lookup("sample_type", depths),
        root_columns=["study_id", *SAMPLE_LIST_COLUMNS],
        child_columns=ALIQUOT_COLUMNS,
    )
    return paths.withColumnRenamed("l1_study_id", "study_id")


def find_excluded_samples(
    samples: DataFrame, depths: Mapping[str, int] = MAX_DEPTH_BY_SAMPLE_TYPE
) -> DataFrame:
    """Return the samples excluded by :func:`flatten_lineage`, each with a ``reason``."""
    sample_type = col("sample_type")
    max_depth = map_lookup("sample_type", depths)
    join_keys = ["study_id", "sample_type", "parent_barcode"]

    def to_parent_keys(df: DataFrame) -> DataFrame:
        return df.select("study_id", "sample_type", "barcode").toDF(*join_keys)

    # Per level, the rows that have not reached their type's depth limit, so their children qualify.
    parents_by_level = [to_parent_keys(roots(samples).filter(max_depth > 1))]
    for level in range(2, max(depths.values())):
        children = join_lookup(
            samples.filter(max_depth > level),
            parents_by_level[-1].distinct(),
            join_keys,
            "left_semi",
        )
        parents_by_level.append(to_parent_keys(children))

    # Only types listed in depths are collected, which bounds the size of these sets.
    parents = (
        union_tables(
            to_parent_keys(samples),
            union_tables(*parents_by_level).withColumn("has_room", lit(True)),
        )
        .groupBy("study_id", "parent_barcode")
        .agg(
            collect_set(when(max_depth.isNotNull(), sample_type)).alias("types"),
            collect_set(when(col("has_room"), sample_type)).alias("types_with_room"),
        )
    )
    reason = (
        when(max_depth.isNull(), "unlisted_type")
        .when(col("types").isNull(), "parent_missing")
        .when(~array_contains("types", sample_type), "parent_other_type")
        .when(~array_contains("types_with_room", sample_type), "out_of_reach")
    )
    candidates = samples.filter(max_depth.isNull() | col("parent_barcode").isNotNull())
    return (
        join_lookup(candidates, parents, ["study_id", "parent_barcode"])
        .select(
            "study_id",
            "sample_id",
            "barcode",
            "parent_barcode",
            sample_type,
            reason.alias("reason"),
        )
        .dropna(subset="reason")
    )


def get_available_leaf_aliquots(samples: DataFrame) -> DataFrame:
    """Return the available samples that have no child aliquots."""
    parent_barcodes = samples.select(
        "study_id", col("parent_barcode").alias("barcode")
    ).distinct()
    available = samples.filter(col("sample_status") == "Available").dropna(
        subset="barcode"
    )
    return join_lookup(available, parent_barcodes, ["study_id", "barcode"], "left_anti")


def count_available_aliquots(samples: DataFrame) -> DataFrame:
    """Count the available leaf aliquots by study, sample type and freezer."""
    freezer = substring_index("storage_location", "/", 1)
    return (
        get_available_leaf_aliquots(samples)
        .groupBy("study_id", "sample_type", freezer.alias("freezer"))
        .agg(
            count_distinct("barcode").alias("aliquots"),
            F.min("received_date").alias("oldest_received"),
        )
    )
