"""Reconcile lab containers against biorepository samples.

Where both sides reduce to one row per key, they are unioned and aggregated together. This replaces
a full outer join with a single shuffle of partial aggregates, so skewed keys add no extra cost.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count_if,
    datediff,
    explode,
    inline,
    lit,
    struct,
    trunc,
    when,
)

from trialweave.functions.text import ascii_upper
from trialweave.operators.joins import join_lookup
from trialweave.operators.reshape import union_tables
from trialweave.operators.similarity import find_one_edit_pairs
from trialweave.plans.lab.containers import SPECIMEN_KEYS
from trialweave.plans.specimens.lineage import roots
from trialweave.settings import BIOREPOSITORY
from trialweave.workspace import materialize

# Maps each turnaround stage to its start and end date columns.
TURNAROUND_STAGES = {
    "site_to_lab": ("collection_date", "receipt_date"),
    "at_lab": ("receipt_date", "shipped_date"),
    "lab_to_repo": ("shipped_date", "received_date"),
}


def reconcile_specimens(containers: DataFrame, samples: DataFrame) -> DataFrame:
    """Classify each specimen by which sources contain it and whether their subjects match."""
    at_lab = col("at_lab")
    screening_number = col("screening_number")
    outcome = (
        when(col("repo_rows") == 0, "lab_only")
        .when(col("lab_rows") == 0, "repo_only")
        .when(
            col("lab_screening_number") != col("repo_screening_number"),
            "subject_mismatch",
        )
        .otherwise("matched")
    )
    return (
        _get_reconciliation_inputs(containers, samples)
        .groupBy(*SPECIMEN_KEYS)
        .agg(
            count_if(at_lab).alias("lab_rows"),
            count_if(~at_lab).alias("repo_rows"),
            F.min(when(at_lab, screening_number)).alias("lab_screening_number"),
            F.min(when(~at_lab, screening_number)).alias("repo_screening_number"),
        )
        .withColumn("outcome", outcome)
    )


def reconcile_visit_counts(
    containers: DataFrame, samples: DataFrame, *, match_nulls: bool = True
) -> DataFrame:
    """Compare counts of shipped containers and received root samples per subject and visit.

    With ``match_nulls``, null screening numbers and visit labels compare equal across the two
    sources. Otherwise, rows with a null in either column are counted separately for each source.
    """
    subject_keys = ["study_id", "screening_number"]
    combined = union_tables(
        _filter_shipped_to_biorepository(containers).select(
            *subject_keys, "visit_description", lit(True).alias("at_lab")
        ),
        roots(samples).select(*subject_keys, "visit_name", lit(False).alias("at_lab")),
    ).withColumn(
        "visit_label", ascii_upper(coalesce("visit_description", "visit_name"))
    )
    at_lab = col("at_lab")
    has_null_key = col("screening_number").isNull() | col("visit_label").isNull()
    extra_keys = [] if match_nulls else [when(has_null_key, at_lab).alias("side")]
    return (
        combined.groupBy(*subject_keys, "visit_label", *extra_keys)
        .agg(
            count_if(at_lab).alias("shipped_rows"),
            count_if(~at_lab).alias("received_rows"),
        )
        .withColumn("shortfall", col("shipped_rows") - col("received_rows"))
        .drop("side")
    )


def find_overdue_shipments(
    containers: DataFrame, samples: DataFrame, run_date: date, grace_days: int = 14
) -> DataFrame:
    """Return specimens shipped more than ``grace_days`` ago that have no biorepository record."""
    shipped_screening_number = when(
        col("shipped_time").isNotNull(), col("screening_number")
    )
    shipments = (
        _filter_shipped_to_biorepository(containers)
        .dropna(subset="specimen_id")
        .groupBy(*SPECIMEN_KEYS)
        .agg(
            F.min(shipped_screening_number).alias("screening_number"),
            F.min("shipped_time").cast("date").alias("shipped_date"),
        )
        .withColumn(
            "days_overdue", datediff(lit(run_date), "shipped_date") - grace_days
        )
    )
    received_keys = (
        samples.select("study_id", "barcode").distinct().toDF(*SPECIMEN_KEYS)
    )
    return shipments.filter(col("days_overdue") > 0).join(
        received_keys, SPECIMEN_KEYS, "left_anti"
    )


def summarize_turnaround(containers: DataFrame, samples: DataFrame) -> DataFrame:
    """Summarize the duration of each stage by study and start month, with exact percentiles."""
    date_cols = sorted(
        {date_col for bounds in TURNAROUND_STAGES.values() for date_col in bounds}
    )
    stage_structs = [
        struct(
            lit(stage).alias("leg"),
            trunc(start, "month").alias("start_month"),
            datediff(end, start).alias("days"),
        )
        for stage, (start, end) in TURNAROUND_STAGES.items()
    ]
    group_keys = ["study_id", "leg", "start_month"]
    days = col("days")
    count = col("count")
    histogram = (
        _get_reconciliation_inputs(containers, samples)
        .withColumn("shipped_date", col("shipped_time").cast("date"))
        .groupBy(*SPECIMEN_KEYS)
        .agg(*[F.min(date_col).alias(date_col) for date_col in date_cols])
        .select("study_id", inline(array(*stage_structs)))
        .filter(days >= 0)
        .groupBy(*group_keys, days)
        .count()
    )
    # Each group now has one row per duration in days, so the date range bounds the partition size.
    window = Window.partitionBy(*group_keys)
    window_counts = {
        "so_far": F.sum(count).over(window.orderBy(days)),
        "all": F.sum(count).over(window),
    }

    def percentile(percent: int) -> Column:
        return F.min(when(100 * col("so_far") >= percent * col("all"), days))

    return (
        histogram.withColumns(window_counts)
        .groupBy(*group_keys)
        .agg(
            F.sum(count).alias("specimens"),
            (F.sum(days * count) / F.sum(count)).alias("mean_days"),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
            F.max(days).alias("max_days"),
        )
    )


def suggest_typo_fixes(containers: DataFrame, samples: DataFrame) -> DataFrame:
    """Pair each unmatched root barcode with the unmatched lab specimen IDs at edit distance 1."""
    at_lab = col("at_lab")
    combined = materialize(
        _get_reconciliation_inputs(containers, samples).select(
            *SPECIMEN_KEYS, "screening_number", at_lab
        )
    )
    unmatched = materialize(
        combined.groupBy(*SPECIMEN_KEYS)
        .agg(bool_and(at_lab).alias("lab_only"), bool_and(~at_lab).alias("repo_only"))
        .filter("lab_only OR repo_only")
    )
    pairs = materialize(
        find_one_edit_pairs(
            unmatched.filter("repo_only").select(
                "study_id", col("specimen_id").alias("barcode")
            ),
            unmatched.filter("lab_only").select(*SPECIMEN_KEYS),
            within="study_id",
        )
    )
    # Look up subjects only for IDs that appear in a candidate pair.
    paired_ids = pairs.select(
        "study_id", explode(array("barcode", "specimen_id"))
    ).toDF(*SPECIMEN_KEYS)
    paired_subjects = materialize(
        join_lookup(combined, paired_ids, SPECIMEN_KEYS, "left_semi").distinct()
    )
    repo_subjects = (
        paired_subjects.filter(~at_lab)
        .drop(at_lab)
        .withColumnRenamed("specimen_id", "barcode")
    )
    same_subject_pairs = join_lookup(
        join_lookup(pairs, repo_subjects, ["study_id", "barcode"], "inner"),
        paired_subjects.filter(at_lab),
        [*SPECIMEN_KEYS, "screening_number"],
        "left_semi",
    )
    # Barcode length and alphabet size bound the pairs per barcode, and thus the partition size.
    candidate_count = F.count("*").over(Window.partitionBy("study_id", "barcode"))
    return (
        union_tables(pairs, same_subject_pairs)
        .groupBy(*pairs.columns)
        .agg((F.count("screening_number") > 0).alias("same_subject"))
        .withColumn("candidates", candidate_count)
    )


def _filter_shipped_to_biorepository(containers: DataFrame) -> DataFrame:
    return containers.filter(col("shipped_to") == BIOREPOSITORY)


def _get_reconciliation_inputs(containers: DataFrame, samples: DataFrame) -> DataFrame:
    """Union containers and root samples (barcode as ``specimen_id``), dropping null IDs."""
    root_samples = roots(samples).withColumnRenamed("barcode", "specimen_id")
    return union_tables(
        containers.withColumn("at_lab", lit(True)),
        root_samples.withColumn("at_lab", lit(False)),
    ).dropna(subset="specimen_id")
