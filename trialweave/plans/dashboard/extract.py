"""Build the wide extract that joins a study's subjects, visits, containers and aliquots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    left,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from trialweave.functions.text import normalize_id
from trialweave.operators.columns import drop_columns, prefix_columns
from trialweave.operators.joins import (
    CLUSTERED_JOIN_SETTINGS,
    join_lookup,
    skew_outer_join,
)
from trialweave.operators.reshape import union_tables
from trialweave.plans.subjects.roster import SUBJECT_KEYS
from trialweave.session import session_settings
from trialweave.workspace import materialize

# Sort order of the extract, ascending with nulls first. The trailing barcodes are tiebreakers
# only, so that rows with otherwise equal sort keys can be split across several tasks.
DISPLAY_ORDER = (
    "study_id",
    "clin_screening_number",
    "clin_visit_date",
    "lab_screening_number",
    "lab_visit_time",
    "repo_l1_screening_number",
    "repo_l1_received_date",
    "lab_specimen_id",
    "repo_l1_barcode",
)

# The extract columns required by the run summary.
COUNTED_COLUMNS_SCHEMA = """study_id string, clin_study_id string, lab_file_name string,
    repo_l1_file_name string"""

# Subjects with more status rows are joined before the sort, to spread the fan-out over many tasks.
_MAX_DEFERRED_STATUSES = 32


def join_listings(
    statuses: DataFrame, visits: DataFrame, containers: DataFrame, lineage: DataFrame
) -> tuple[DataFrame, DataFrame, int]:
    """Combine the four listings, preserving every row of each.

    Containers are joined to lineage paths on specimen id and root barcode. Visits are unioned as
    separate rows, since they share no join key with containers. Each row is then joined to its
    subject on the first non-null screening number: the visit's, the container's or the root's.
    Columns are prefixed with ``clin_``, ``lab_`` or ``repo_`` by source, and null keys never match.

    A subject who is in several exports, or moved between sites, has several status rows. Each is
    joined to all of the subject's visits and containers, so filter to one before counting those.

    This fan-out accounts for most of the extract's size, so the extract is returned in two
    materialized parts: its rows, and the subject details that ``StudyExtractStore.publish_sorted``
    joins in after the rows are shuffled to the write tasks. The third value is the final row count.
    """
    specimens = skew_outer_join(
        prefix_columns(containers, "lab_"),
        prefix_columns(lineage, "repo_"),
        ["lab_study_id", "lab_specimen_id"],
        ["repo_study_id", "repo_l1_barcode"],
        cluster=_kit_id,
    )
    visits = visits.select(*SUBJECT_KEYS, "visit_name", "visit_date")
    activity = union_tables(
        prefix_columns(visits, "clin_", keep=SUBJECT_KEYS), specimens
    )
    screening_number = coalesce(
        "screening_number", "lab_screening_number", "repo_l1_screening_number"
    )
    activity = activity.withColumns(
        {
            "study_id": coalesce("study_id", "lab_study_id", "repo_study_id"),
            "screening_number": normalize_id(screening_number),
        }
    )
    with session_settings(activity.sparkSession, CLUSTERED_JOIN_SETTINGS):
        activity = materialize(
            drop_columns(activity, ["lab_study_id", "repo_study_id"])
        )
    return _join_subjects(materialize(prefix_columns(statuses, "clin_")), activity)


def summarize_run(deliveries: DataFrame, published: DataFrame) -> DataFrame:
    """Return each study's ``outcome``, ``lab_file``, ``sample_file`` and row counts.

    The counts are null for a study that was not published because a file is missing.
    """
    has_container, has_root = (
        col(f"{prefix}_file_name").isNotNull() for prefix in ("lab", "repo_l1")
    )
    count_exprs = {
        "extract_rows": count("*"),
        "lab_rows": count_if(has_container),
        "sample_rows": count_if(has_root),
        "matched_rows": count_if(has_container & has_root),
        "rows_without_subject": count_if(col("clin_study_id").isNull()),
    }
    study_counts = published.groupBy("study_id").agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    outcome = (
        when(col("lab_file").isNull(), "no_lab_file")
        .when(col("sample_file").isNull(), "no_sample_file")
        .otherwise("published")
    )
    count_columns = [
        when(outcome == "published", zeroifnull(name)).alias(name)
        for name in count_exprs
    ]
    return deliveries.join(study_counts, "study_id", "left").select(
        "study_id", outcome.alias("outcome"), "lab_file", "sample_file", *count_columns
    )


def _kit_id(study: Column, specimen: Column) -> Column:
    """Return the study and the specimen id without its container number.

    This is the clustering key, because the containers of a kit share most column values.
    """
    return struct(
        study.alias("study"), left(specimen, length(specimen) - 2).alias("kit")
    )


def _join_subjects(
    subjects: DataFrame, activity: DataFrame
) -> tuple[DataFrame, DataFrame, int]:
    """Full outer join subjects to activity.

    The join is deferred for rows whose own screening number determines their sort position.
    """
    subjects = subjects.withColumns(
        dict(
            zip(
                SUBJECT_KEYS,
                [col("clin_study_id"), normalize_id("clin_screening_number")],
            )
        )
    )
    key_stats = materialize(_compute_subject_key_stats(subjects, activity))
    is_paired = col("is_paired")
    n_rows, max_statuses = key_stats.agg(
        zeroifnull(F.sum("joined_rows")),
        F.max(when(is_paired & ~col("is_regular"), col("statuses"))),
    ).first()
    # Materializing gives these keys a known size, so a small set can be joined without a shuffle.
    irregular_keys = materialize(_irregular_subject_keys(key_stats))

    def join_on_subject(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        return join_lookup(df, keys, SUBJECT_KEYS, how, match_nulls=True)

    # Unmatched activity needs no join. It gets a null clin_screening_number, so it sorts first.
    is_regular = is_paired.isNull()
    unjoined_activity = (
        join_on_subject(activity, irregular_keys, "left")
        .filter(is_regular | ~is_paired)
        .withColumn("clin_screening_number", when(is_regular, col("screening_number")))
    )
    unmatched_subjects = join_on_subject(
        subjects, irregular_keys.filter(~is_paired), "left_semi"
    )
    rows = union_tables(unmatched_subjects, unjoined_activity.drop("is_paired"))
    if max_statuses is not None:
        matched_keys = irregular_keys.filter(is_paired)
        matched_subjects = join_on_subject(
            subjects, matched_keys, "left_semi"
        ).withColumnRenamed("screening_number", "subject")
        joined = skew_outer_join(
            matched_subjects.drop("study_id"),
            join_on_subject(activity, matched_keys, "left_semi"),
            ["clin_study_id", "subject"],
            SUBJECT_KEYS,
            multiplies=max_statuses > _MAX_DEFERRED_STATUSES,
        )
        rows = union_tables(rows, materialize(joined.drop("subject")))
    rows = rows.select("study_id", *drop_columns(rows, SUBJECT_KEYS).columns)
    return (
        rows,
        join_on_subject(subjects, irregular_keys, "left_anti").drop("screening_number"),
        n_rows,
    )


def _compute_subject_key_stats(subjects: DataFrame, activity: DataFrame) -> DataFrame:
    """Compute ``statuses``, ``joined_rows``, ``is_paired`` and ``is_regular`` for each subject key.

    A key is paired if it is non-null and present on both sides. A paired key is regular if it has
    at most ``_MAX_DEFERRED_STATUSES`` status rows and none has a float suffix such as ``.0``.
    """
    raw_number = col("clin_screening_number")
    keys = union_tables(
        subjects.select(*SUBJECT_KEYS, raw_number),
        activity.select(*SUBJECT_KEYS, lit(True).alias("is_used")),
    )
    status_count = count(raw_number)
    activity_count = count("is_used")
    is_paired = col("study_id").isNotNull() & (status_count > 0) & (activity_count > 0)
    has_float_suffix = count_if(raw_number != col("screening_number")) > 0
    return keys.groupBy(*SUBJECT_KEYS).agg(
        status_count.alias("statuses"),
        when(is_paired, status_count * activity_count)
        .otherwise(count("*"))
        .alias("joined_rows"),
        is_paired.alias("is_paired"),
        (
            is_paired & (status_count <= _MAX_DEFERRED_STATUSES) & ~has_float_suffix
        ).alias("is_regular"),
    )


def _irregular_subject_keys(key_stats: DataFrame) -> DataFrame:
    """Return the keys that are null or unmatched, or have a float suffix or too many statuses."""
    return key_stats.filter(~col("is_regular")).select(*SUBJECT_KEYS, "is_paired")
