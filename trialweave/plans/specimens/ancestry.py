"""Sample ancestry at any depth, across sample types and through pooled tubes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from trialweave.operators.graph import (
    find_cyclic_components,
    find_descendants,
    find_nearest_roots,
)
from trialweave.operators.joins import join_lookup
from trialweave.operators.reshape import union_tables
from trialweave.plans.subjects.roster import SUBJECT_KEYS
from trialweave.plans.subjects.status import CONSENT_WITHDRAWN
from trialweave.workspace import materialize

_SAMPLE_KEYS = ["study_id", "barcode"]


def trace_to_roots(samples: DataFrame) -> DataFrame:
    """Return each barcode's nearest root and its distance in generations, or nulls if none."""
    return find_nearest_roots(_get_parent_edges(samples)).toDF(
        *_SAMPLE_KEYS, "root_barcode", "generations"
    )


def find_cycles(samples: DataFrame) -> DataFrame:
    """Find barcodes that are their own ancestors, with each cycle's minimum barcode and size."""
    members = materialize(
        find_cyclic_components(_get_parent_edges(samples)).toDF(*_SAMPLE_KEYS, "group")
    )
    cycles = members.groupBy("study_id", "group").agg(
        F.min("barcode").alias("cycle_id"), count("*").alias("cycle_size")
    )
    return join_lookup(members, cycles, ["study_id", "group"], "inner").drop("group")


def find_withdrawn_subjects(recorded_statuses: DataFrame) -> DataFrame:
    """Return the subjects with a consent withdrawal recorded in any export."""
    return (
        recorded_statuses.filter(col("recorded_status") == CONSENT_WITHDRAWN)
        .select(*SUBJECT_KEYS)
        .distinct()
    )


def build_recall_list(samples: DataFrame, recorded_statuses: DataFrame) -> DataFrame:
    """List the samples labelled with a subject who withdrew consent, and all their descendants."""
    withdrawn = find_withdrawn_subjects(recorded_statuses)
    sample_subjects = samples.select(*_SAMPLE_KEYS, "screening_number").dropna()
    labelled = materialize(
        join_lookup(sample_subjects, withdrawn, SUBJECT_KEYS, "left_semi").distinct()
    )
    descendants = find_descendants(
        _get_parent_edges(samples), labelled.toDF("scope", "node", "origin")
    )
    flagged = (
        union_tables(
            descendants.toDF(*labelled.columns), labelled.withColumn("label", lit(True))
        )
        .groupBy(*SUBJECT_KEYS, "barcode")
        .agg((count("label") > 0).alias("is_labelled"))
    )
    available = (
        samples.filter(col("sample_status") == "Available")
        .groupBy(*_SAMPLE_KEYS)
        .agg(lit(True).alias("is_available"))
    )
    return join_lookup(flagged, available, _SAMPLE_KEYS).fillna({"is_available": False})


def _get_parent_edges(samples: DataFrame) -> DataFrame:
    with_barcode = samples.dropna(subset="barcode")
    return with_barcode.select(*_SAMPLE_KEYS, "parent_barcode").toDF(
        "scope", "node", "parent"
    )
