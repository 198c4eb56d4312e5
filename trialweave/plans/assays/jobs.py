"""Assay result jobs. ``tables`` is the directory containing the input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from trialweave.plans.assays import profiles, results, tracing
from trialweave.plans.subjects.roster import get_enrolled_subjects
from trialweave.sinks.versioned import replace_table
from trialweave.sources.tables import read_table, read_tables
from trialweave.workspace import new_scratch_path


def assay_unpivot(
    spark: SparkSession,
    tables: str,
    *,
    anchors: Sequence[str] = results.ID_COLUMNS,
    first_assay: int | None = None,
) -> DataFrame:
    """Unpivot the assay columns to one row per result, keeping samples with no results."""
    return results.unpivot_assays(
        read_table(spark, tables, "assay_results"), anchors, first_assay
    )


def assay_result_tracing(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Trace each tested sample to its lab container, and quarantine unreliable results.

    All rows are written with their assay values to a new table version at ``output``, partitioned
    into ``verdict=traced`` and ``verdict=quarantined``.
    """
    traced = tracing.trace_results(
        *read_tables(spark, tables, "assay_results", "lab_containers")
    )
    verdict = when(col("outcome") == tracing.TRACED, "traced").otherwise("quarantined")
    output_path = output or new_scratch_path(spark, "traced-results")
    written = replace_table(
        traced.withColumn("verdict", verdict), output_path, ["verdict"]
    )
    return written.select(*tracing.TRACE_COLUMNS)


def assay_summary_by_arm(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize each numeric assay by study, treatment arm and visit."""
    enrolled = get_enrolled_subjects(*read_tables(spark, tables, "studies", "subjects"))
    return results.summarize_by_arm(
        read_table(spark, tables, "assay_results"), enrolled
    )


def assay_change_from_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each subject's assay levels at later visits with the screening baseline."""
    return results.change_from_baseline(read_table(spark, tables, "assay_results"))


def approx_assay_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the range and median of each numeric assay per study, for plausibility checks."""
    return results.estimate_quantiles(read_table(spark, tables, "assay_results"))


def assay_profile_clusters(
    spark: SparkSession, tables: str, *, clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster tested samples into immune profiles by their cell-marker levels."""
    return profiles.cluster_profiles(
        read_table(spark, tables, "assay_results"), clusters, seed
    )
