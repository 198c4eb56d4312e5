"""Cross-check warehouse subjects against vendor data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    count_if,
    datediff,
    greatest,
    least,
    lit,
    substr,
    when,
)

from trialweave.functions.visits import SCREEN_FAILURE
from trialweave.operators.graph import connected_components
from trialweave.operators.joins import join_lookup
from trialweave.operators.reshape import union_tables
from trialweave.plans.subjects.roster import SUBJECT_KEYS


def compute_source_coverage(
    enrolled: DataFrame, containers: DataFrame, samples: DataFrame, assays: DataFrame
) -> DataFrame:
    """Count each subject's rows per source and label it warehouse-only, vendor-only or both."""
    sources = {
        "subject_records": enrolled,
        "lab_rows": containers,
        "sample_rows": samples,
        "assay_rows": assays.withColumnRenamed("screening_id", "screening_number"),
    }
    tagged_dfs = [
        df.select(*SUBJECT_KEYS, lit(name).alias("source"))
        for name, df in sources.items()
    ]
    counts = (
        union_tables(*tagged_dfs)
        .groupBy(*SUBJECT_KEYS)
        .agg(*[count_if(col("source") == name).alias(name) for name in sources])
    )
    coverage = (
        when(col("subject_records") == 0, "vendor_only")
        .when(greatest("lab_rows", "sample_rows", "assay_rows") == 0, "warehouse_only")
        .otherwise("both")
    )
    return counts.dropna(subset=SUBJECT_KEYS).withColumn("coverage", coverage)


def build_identity_groups(
    enrolled: DataFrame, containers: DataFrame, samples: DataFrame
) -> DataFrame:
    """Group screening and patient numbers linked by any source into connected components.

    A valid group has exactly one number of each kind; any other is flagged ``is_tangled``.
    """

    def add_prefix(prefix: str, col_name: str) -> Column:
        return concat(lit(prefix), col_name)

    edge_dfs = [
        df.select(
            col("study_id").alias("scope"),
            add_prefix("S", "screening_number").alias("node"),
            add_prefix("P", patient_number_col).alias("parent"),
        )
        for df, patient_number_col in (
            (enrolled, "patient_number"),
            (containers, "patient_id"),
            (samples, "enrollment_number"),
        )
    ]
    node = col("node")
    members = connected_components(union_tables(*edge_dfs).dropna()).select(
        col("scope").alias("study_id"),
        when(node.startswith("S"), substr(node, lit(2))).alias("screening_number"),
        "group",
    )
    groups = members.groupBy("study_id", "group").agg(
        F.min("screening_number").alias("group_id"),
        count("screening_number").alias("screening_numbers"),
        count_if(col("screening_number").isNull()).alias("patient_numbers"),
    )
    return (
        join_lookup(members.dropna(), groups, ["study_id", "group"], "inner")
        .drop("group")
        .withColumn("is_tangled", greatest("screening_numbers", "patient_numbers") > 1)
    )


def find_visits_without_specimens(
    enrolled: DataFrame,
    visits: DataFrame,
    containers: DataFrame,
    tolerance_days: int = 3,
) -> DataFrame:
    """Return visits with no collection within ``tolerance_days``, plus the previous and next one.

    Visit and collection dates are merged into one timeline per subject. It has one row per date,
    so the date range bounds the window partition size however many containers a subject has.
    """
    eligible_visits = visits.filter(~col("visit_name").eqNullSafe(SCREEN_FAILURE)).join(
        enrolled.select("patient_rec_id", *SUBJECT_KEYS), "patient_rec_id"
    )
    collection_date = col("collection_date")
    timeline = (
        union_tables(
            eligible_visits.select(*SUBJECT_KEYS, col("visit_date").alias("day")),
            containers.select(
                *SUBJECT_KEYS,
                collection_date.alias("day"),
                lit(True).alias("collected"),
            ),
        )
        .groupBy(*SUBJECT_KEYS, "day")
        .agg(when(bool_or("collected"), col("day")).alias("collection_date"))
    )
    subject_window = Window.partitionBy(*SUBJECT_KEYS)
    day = col("day")
    nearest_collections = timeline.select(
        *SUBJECT_KEYS,
        day.alias("visit_date"),
        F.max(collection_date)
        .over(subject_window.orderBy(day))
        .alias("previous_collection"),
        F.min(collection_date)
        .over(subject_window.orderBy(day.desc()))
        .alias("next_collection"),
    )
    days_to_nearest = least(
        datediff("visit_date", "previous_collection"),
        datediff("next_collection", "visit_date"),
    )
    unmatched_dates = nearest_collections.filter(
        days_to_nearest.isNull() | (days_to_nearest > tolerance_days)
    )
    return join_lookup(
        eligible_visits.select("visit_id", *SUBJECT_KEYS, "visit_name", "visit_date"),
        unmatched_dates,
        [*SUBJECT_KEYS, "visit_date"],
        "inner",
    )
