"""Landing zone jobs.

``tables`` is the directory containing the input tables. If ``root`` is set, a job crawls the
landing zone in that directory instead of reading the ``landing_files`` table. Jobs that write data
do so at ``output``, which defaults to a new scratch directory on the cluster's shared storage.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size

from trialweave.plans.landing import (
    deliveries,
    extracts,
    labels,
    manifests,
    name_model,
    profiling,
    renaming,
    supersession,
)
from trialweave.settings import RUN_DATE, TRAINING_CUTOFF
from trialweave.sinks.reports import report
from trialweave.sinks.versioned import replace_table
from trialweave.sources import landing as zone
from trialweave.sources.landing import read_landing_zone
from trialweave.sources.rules import (
    invalid_rule_files,
    parse_rule_files,
    renames,
    rules,
)
from trialweave.sources.tables import read_table
from trialweave.workspace import materialize, new_scratch_path

# Audited dataset kinds, mapped to the case-insensitive patterns a dataset name must contain.
AUDITED_KINDS = {"inventory": ("_h", "_inv"), "results": ("_h", "_res")}


def newest_file_per_dataset(
    spark: SparkSession,
    tables: str,
    *,
    root: str | None = None,
    required: Sequence[str] = (),
) -> DataFrame:
    """List all datasets with their current snapshots; fail if a ``required`` dataset has none."""
    return deliveries.get_latest_snapshots(
        read_landing_zone(spark, tables, root), required
    )


def dataset_delivery_report(
    spark: SparkSession,
    tables: str,
    *,
    root: str | None = None,
    run_date: date = RUN_DATE,
    stale_after_days: int = 30,
) -> DataFrame:
    """Report each dataset's delivery gaps, unchanged re-sends, out-of-order files and staleness."""
    landing = read_landing_zone(spark, tables, root)
    return deliveries.build_delivery_report(landing, run_date, stale_after_days)


def superseded_snapshot_loss(
    spark: SparkSession, tables: str, *, root: str | None = None
) -> DataFrame:
    """Report data in older snapshots that the latest lacks, to show which are safe to archive."""
    return supersession.measure_snapshot_loss(read_landing_zone(spark, tables, root))


def input_manifests(
    spark: SparkSession,
    tables: str,
    *,
    root: str | None = None,
    dataset_roots: Sequence[str] | None = None,
    templates: Mapping[str, str] = manifests.FILENAME_TEMPLATES,
    markers: Mapping[str, str] = manifests.MARKER_FILES,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """List each consumer's current input files; write its manifest only if it ran on ``run_date``."""
    landing = read_landing_zone(spark, tables, root)
    matched = manifests.match_templates(landing, templates, dataset_roots)
    location = output or new_scratch_path(spark, "manifests")
    return manifests.write_manifests(landing, matched, markers, run_date, location)


def csv_header_labels(
    spark: SparkSession, tables: str, *, root: str | None = None
) -> DataFrame:
    """Read the header of every snapshot into one row per label."""
    return labels.explode_labels(
        zone.headers(read_landing_zone(spark, tables, root)), "file_path"
    )


def header_column_counts(
    spark: SparkSession,
    tables: str,
    *,
    root: str | None = None,
    kinds: Mapping[str, Sequence[str]] = AUDITED_KINDS,
) -> DataFrame:
    """Count the columns in the latest file of each inventory and results dataset."""
    headers = labels.headers_by_kind(read_landing_zone(spark, tables, root), kinds)
    return headers.withColumn("column_count", array_size("labels")).drop("labels")


def header_label_counts(
    spark: SparkSession,
    tables: str,
    *,
    root: str | None = None,
    kinds: Mapping[str, Sequence[str]] = AUDITED_KINDS,
) -> DataFrame:
    """Count each column label in the latest files of the inventory and results datasets."""
    headers = labels.headers_by_kind(read_landing_zone(spark, tables, root), kinds)
    return labels.count_labels(headers, "dataset_kind")


def header_drift_history(
    spark: SparkSession, tables: str, *, root: str | None = None
) -> DataFrame:
    """Report header changes between consecutive deliveries of each dataset."""
    return labels.detect_header_drift(
        zone.headers(read_landing_zone(spark, tables, root))
    )


def label_spelling_variants(
    spark: SparkSession, tables: str, *, root: str | None = None
) -> DataFrame:
    """Group current labels that differ only in case, spacing or punctuation."""
    return labels.find_spelling_variants(
        zone.read_current_headers(read_landing_zone(spark, tables, root))
    )


def approx_frequent_labels(
    spark: SparkSession, tables: str, *, root: str | None = None, share: float = 0.005
) -> DataFrame:
    """Estimate counts for labels with a frequency of at least ``share`` across all snapshots."""
    return labels.estimate_frequent_labels(
        zone.headers(read_landing_zone(spark, tables, root)), share
    )


def approx_nearest_header(
    spark: SparkSession,
    tables: str,
    *,
    root: str | None = None,
    min_similarity: float = 0.4,
) -> DataFrame:
    """For each dataset without rename rules, find one with a similar header and reusable rules."""
    landing = read_landing_zone(spark, tables, root)
    return labels.suggest_rule_sources(
        zone.read_current_headers(landing), renames(landing), min_similarity
    )


def rule_file_entries(
    spark: SparkSession,
    tables: str,
    *,
    root: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Read all rule files into one row per rule. Invalid files are reported at ``output``."""
    landing = read_landing_zone(spark, tables, root)
    return _report_and_get_rules(landing, output).drop("dataset", "modified_at")


def rule_file_problems(
    spark: SparkSession, tables: str, *, root: str | None = None
) -> DataFrame:
    """List invalid rule files, which yield no rules, with their validation errors."""
    return invalid_rule_files(read_landing_zone(spark, tables, root))


def rename_audit(
    spark: SparkSession,
    tables: str,
    *,
    root: str | None = None,
    patterns: Sequence[str] = AUDITED_KINDS["inventory"],
    output: str | None = None,
) -> DataFrame:
    """List the distinct renames and derived columns of datasets matching ``patterns``.

    Invalid rule files are reported at ``output``.
    """
    landing = read_landing_zone(spark, tables, root).filter(
        zone.match_dataset_patterns(patterns)
    )
    return renaming.audit_renames(_report_and_get_rules(landing, output))


def rename_chain_resolution(
    spark: SparkSession, tables: str, *, root: str | None = None
) -> DataFrame:
    """Resolve each dataset's rename chains to the final column names."""
    return renaming.resolve_chains(renames(read_landing_zone(spark, tables, root)))


def rename_conflicts(
    spark: SparkSession, tables: str, *, root: str | None = None
) -> DataFrame:
    """Find vendor labels that rule files map to different standard names."""
    return renaming.find_conflicts(renames(read_landing_zone(spark, tables, root)))


def rule_coverage(
    spark: SparkSession, tables: str, *, root: str | None = None
) -> DataFrame:
    """Find current columns with no rename rule, and rules whose column no longer exists."""
    landing = read_landing_zone(spark, tables, root)
    return renaming.check_coverage(zone.read_current_headers(landing), rules(landing))


def label_synonym_groups(
    spark: SparkSession, tables: str, *, root: str | None = None
) -> DataFrame:
    """Group labels and standard names connected by rename rules into a draft data dictionary."""
    return renaming.synonym_groups(renames(read_landing_zone(spark, tables, root)))


def label_mapping_model(
    spark: SparkSession,
    tables: str,
    *,
    root: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on rules written before ``cutoff`` and predict standard names for later labels."""
    return name_model.suggest_names(
        renames(read_landing_zone(spark, tables, root)), cutoff
    )


def landing_conformance(
    spark: SparkSession, tables: str, *, root: str | None = None
) -> DataFrame:
    """Validate the structure of every snapshot before it is loaded."""
    snapshots = zone.snapshots(read_landing_zone(spark, tables, root))
    return profiling.check_structure(zone.spread(snapshots))


def landing_column_profile(
    spark: SparkSession, tables: str, *, root: str | None = None
) -> DataFrame:
    """Profile the completeness, cardinality and data type of each column in the current files."""
    return profiling.profile_columns(
        zone.get_current_snapshots(read_landing_zone(spark, tables, root))
    )


def inventory_files_union(
    spark: SparkSession, tables: str, *, root: str | None = None
) -> DataFrame:
    """Union all inventory snapshots by column label and add source file metadata to each row."""
    return extracts.union_inventories(read_landing_zone(spark, tables, root))


def harmonized_inventory(
    spark: SparkSession,
    tables: str,
    *,
    root: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Apply rename rules to each vendor's latest inventory and write one standardized table."""
    inventory = extracts.harmonize_inventories(read_landing_zone(spark, tables, root))
    return replace_table(
        inventory, output or new_scratch_path(spark, "harmonized-inventory")
    )


def assay_files_unpivot(
    spark: SparkSession, tables: str, *, root: str | None = None
) -> DataFrame:
    """Unpivot the latest result files, each with its own assay columns, into one long table."""
    return extracts.unpivot_result_files(read_landing_zone(spark, tables, root))


def biopsy_extract(
    spark: SparkSession,
    tables: str,
    *,
    root: str | None = None,
    study_ids: Sequence[str] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Extract biopsies for known studies from the latest forms.

    Rejected files are reported at ``output``.
    """
    landing = read_landing_zone(spark, tables, root)
    report(
        extracts.find_rejected_biopsy_forms(landing), "rejected biopsy forms", output
    )
    return extracts.extract_biopsies(
        landing, read_table(spark, tables, "studies", study_ids)
    )


def biopsy_receipt_tracking(
    spark: SparkSession, tables: str, *, root: str | None = None
) -> DataFrame:
    """Reconcile the biopsies that sites recorded with the specimens in vendors' inventories."""
    return extracts.track_biopsies(read_landing_zone(spark, tables, root))


def _report_and_get_rules(landing: DataFrame, output: str | None) -> DataFrame:
    parsed = materialize(parse_rule_files(landing))
    report(invalid_rule_files(parsed), "invalid rule files", output)
    return rules(parsed)
