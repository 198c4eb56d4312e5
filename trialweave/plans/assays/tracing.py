"""Trace tested samples back to lab containers before their assay results are used."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, when

from trialweave.functions.text import clean_id, null_if_missing
from trialweave.operators.joins import join_lookup
from trialweave.operators.reshape import union_tables
from trialweave.plans.lab.containers import REJECTED, SPECIMEN_KEYS
from trialweave.sources import vendor_files

TRACED = "traced"

# The columns that identify a tested sample, followed by the columns that tracing adds.
TRACE_COLUMNS = (
    *("vendor_id", "study_id", "sample_id", "screening_id", "visit_code"),
    *("lab_screening_number", "lab_visit_code", "collection_date", "outcome"),
)

_SAMPLE_KEYS = ["study_id", "sample_id"]


def trace_results(results: DataFrame, lab_rows: DataFrame) -> DataFrame:
    """Enrich each tested sample with specimen data from the current lab file and an ``outcome``.

    A result is ``traced`` unless its sample is ``unidentified``, was ``withdrawn`` from the lab's
    files, is an ``unknown_specimen``, has a ``subject_mismatch`` or ``visit_mismatch`` with one of
    its containers, or is a ``rejected_specimen``. A null on either side is not a mismatch.
    """
    cleaned_columns = {
        name: null_if_missing(name) for name in ("vendor_id", "study_id", "visit_code")
    }
    cleaned_columns |= {name: clean_id(name) for name in ("sample_id", "screening_id")}

    def has_mismatch(result_col: str, lab_col: str) -> Column:
        return (col(result_col) != col(f"lab_{lab_col}")) | (
            col(result_col) != col(f"last_{lab_col}")
        )

    outcome = (
        when(col("study_id").isNull() | col("sample_id").isNull(), "unidentified")
        .when(col("is_current").isNull(), "unknown_specimen")
        .when(~col("is_current"), "withdrawn")
        .when(has_mismatch("screening_id", "screening_number"), "subject_mismatch")
        .when(has_mismatch("visit_code", "visit_code"), "visit_mismatch")
        .when(col("is_rejected"), "rejected_specimen")
        .otherwise(TRACED)
    )
    tested_samples = results.withColumns(cleaned_columns)
    joined = join_lookup(
        tested_samples, _summarize_specimens(lab_rows, tested_samples), _SAMPLE_KEYS
    )
    output_columns = dict.fromkeys([*results.columns, *TRACE_COLUMNS])
    return joined.withColumn("outcome", outcome).select(*output_columns)


def _summarize_specimens(lab_rows: DataFrame, tested_samples: DataFrame) -> DataFrame:
    """Return one row per tested specimen in any lab file, with values from the current file only.

    Comparing against the min and max is enough to detect a mismatch in any of a specimen's
    containers. The tested ids are unioned into the aggregation as rows with no source file, so
    untested specimens are filtered out there instead of being shuffled again for the join.
    """
    files = vendor_files.rank_files_by_recency(
        vendor_files.get_distinct_files(lab_rows)
    )
    is_current = col("recency") == 1

    def value_if_current(name: str) -> Column:
        return when(is_current, col(name))

    compared_columns = ["screening_number", "visit_code"]
    containers = vendor_files.clean_containers(
        vendor_files.filter_rows_by_files(lab_rows, files)
    )
    return (
        union_tables(
            containers, tested_samples.select(*_SAMPLE_KEYS).toDF(*SPECIMEN_KEYS)
        )
        .groupBy("study_id", col("specimen_id").alias("sample_id"))
        .agg(
            *[
                F.min(value_if_current(name)).alias(f"lab_{name}")
                for name in compared_columns
            ],
            *[
                F.max(value_if_current(name)).alias(f"last_{name}")
                for name in compared_columns
            ],
            F.min(value_if_current("collection_date")).alias("collection_date"),
            bool_or(value_if_current("specimen_status") == REJECTED).alias(
                "is_rejected"
            ),
            bool_or(is_current).alias("is_current"),
            bool_or(col("recency").isNull()).alias("is_tested"),
        )
        .filter(col("is_tested") & col("is_current").isNotNull())
        .drop("is_tested")
    )
