"""Track each visit's tissue from the biopsy form to the vendors' results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when, zeroifnull

from trialweave.functions.text import normalize_id
from trialweave.operators.joins import join_lookup
from trialweave.operators.ranking import latest_per_key
from trialweave.operators.reshape import union_tables
from trialweave.plans.subjects.roster import SUBJECT_KEYS

VISIT_KEYS = [*SUBJECT_KEYS, "visit_code"]


def track_tissue(
    biopsies: DataFrame,
    inventory: DataFrame,
    results: DataFrame,
    enrolled_subjects: DataFrame,
) -> DataFrame:
    """Return one row per visit found in any of the three sources, with its counts and ``stage``.

    Biopsies identify subjects by patient number, the other sources by screening number. If several
    subject records share a number, the latest is used. Rows with a missing number or visit are
    grouped under null.
    """

    def get_latest_subjects(key_column: str, *value_columns: str) -> DataFrame:
        records = enrolled_subjects.select(
            "study_id", key_column, *value_columns, "patient_rec_id"
        )
        return latest_per_key(records, ["study_id", key_column], ["patient_rec_id"])

    biopsy_stats = biopsies.groupBy(
        "study_id",
        normalize_id("enrollment_id").alias("patient_number"),
        col("visit_kit_type").alias("visit_code"),
    ).agg(
        count("*").alias("biopsies"), F.min("collect_datetime").alias("first_collected")
    )
    patient_lookup = get_latest_subjects("patient_number", "screening_number")

    group_keys = [
        "study_id",
        normalize_id("screening_id").alias("screening_number"),
        "visit_code",
    ]
    inventory_stats = inventory.groupBy(*group_keys).agg(
        count("*").alias("inventory_records"),
        F.min("received_date").alias("first_received"),
    )
    result_stats = results.groupBy(*group_keys).agg(
        count_distinct("file_path", "record_number").alias("result_records"),
        count("assay_result").alias("results"),
    )

    count_columns = ["biopsies", "inventory_records", "result_records", "results"]
    date_columns = ["first_collected", "first_received"]
    visits = (
        union_tables(
            join_lookup(biopsy_stats, patient_lookup, ["study_id", "patient_number"]),
            inventory_stats,
            result_stats,
        )
        .groupBy(*VISIT_KEYS)
        .agg(
            *[zeroifnull(F.sum(name)).alias(name) for name in count_columns],
            *[F.min(name).alias(name) for name in date_columns],
        )
    )
    stage = (
        when(col("results") > 0, "tested")
        .when(col("inventory_records") + col("result_records") > 0, "received")
        .otherwise("collected")
    )
    subject_columns = ["arm_name", "site_number"]
    return join_lookup(
        visits, get_latest_subjects("screening_number", *subject_columns), SUBJECT_KEYS
    ).select(
        *VISIT_KEYS,
        *subject_columns,
        *count_columns,
        *date_columns,
        stage.alias("stage"),
    )
