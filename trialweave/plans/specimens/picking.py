"""Select the tubes to send to the testing labs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, struct, url_encode

from trialweave.operators.joins import join_lookup
from trialweave.operators.ordering import row_number_in_group, add_running_aggregates
from trialweave.plans.specimens.ancestry import (
    build_recall_list,
    trace_to_roots,
    find_withdrawn_subjects,
)
from trialweave.plans.specimens.lineage import get_available_leaf_aliquots
from trialweave.plans.subjects.roster import SUBJECT_KEYS
from trialweave.sinks.versioned import replace_table
from trialweave.workspace import materialize

_REQUEST_KEYS = [*SUBJECT_KEYS, "visit_code", "sample_type"]
_TUBE_COLUMNS = ["barcode", "root_barcode", "received_date", "storage_location"]
_SAMPLE_COLUMNS = (
    """study_id barcode parent_barcode screening_number sample_type sample_status
    received_date storage_location""".split()
)


def select_tubes(
    samples: DataFrame, containers: DataFrame, recorded_statuses: DataFrame
) -> DataFrame:
    """Select one tube per subject, visit and sample type, and count the ``spare_tubes``.

    Candidates are available leaf aliquots with a sample type and storage location. Their subject
    and visit come from the root sample's lab containers, which must agree. A tube is excluded if
    that subject withdrew consent, or if it descends from a withdrawn subject's sample. The tube
    received earliest is selected, with ties broken by lowest barcode and then storage location.
    """
    samples = materialize(samples.select(_SAMPLE_COLUMNS))
    subject_visit = struct("screening_number", "visit_code")
    root_visits = (
        containers.dropna(subset=["specimen_id", "screening_number", "visit_code"])
        .groupBy("study_id", col("specimen_id").alias("root_barcode"))
        .agg(F.min(subject_visit).alias("origin"), F.max(subject_visit).alias("other"))
        .filter(col("origin") == col("other"))
        .select("study_id", "root_barcode", "origin.*")
    )
    tubes = get_available_leaf_aliquots(samples).dropna(
        subset=["sample_type", "storage_location"]
    )
    tubes = join_lookup(
        tubes,
        build_recall_list(samples, recorded_statuses),
        ["study_id", "barcode"],
        "left_anti",
    )
    tubes = join_lookup(
        tubes, trace_to_roots(samples), ["study_id", "barcode"], "inner"
    )
    tubes = join_lookup(
        tubes.drop("screening_number"),
        root_visits,
        ["study_id", "root_barcode"],
        "inner",
    )
    eligible = join_lookup(
        tubes, find_withdrawn_subjects(recorded_statuses), SUBJECT_KEYS, "left_anti"
    )

    is_undated = col("received_date").isNull().alias("undated")
    earliest_tube = F.min(
        struct(
            is_undated, "received_date", "barcode", "storage_location", "root_barcode"
        )
    )
    return (
        eligible.groupBy(*_REQUEST_KEYS)
        .agg(
            earliest_tube.alias("tube"),
            (count_distinct("barcode") - 1).alias("spare_tubes"),
        )
        .select(
            *_REQUEST_KEYS, *[f"tube.{name}" for name in _TUBE_COLUMNS], "spare_tubes"
        )
    )


def write_pick_lists(selected_tubes: DataFrame, location: str) -> DataFrame:
    """Number each study's tubes in freezer order, write them partitioned by study, and read back.

    The whole table is overwritten, so a study with nothing left to pick keeps no stale partition.
    """
    sort_columns = ["storage_location", "barcode", "sample_type"]
    numbered = add_running_aggregates(
        selected_tubes, ["study_id"], sort_columns, pick_order=row_number_in_group()
    )
    pick_lists = numbered.withColumn("study", url_encode("study_id"))
    pick_lists = pick_lists.sortWithinPartitions("study", "pick_order")
    return replace_table(pick_lists, location, ["study"]).drop("study")
