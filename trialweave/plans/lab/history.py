"""Track container changes across successive lab files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    greatest,
    lit,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from trialweave.operators.joins import join_lookup
from trialweave.operators.reshape import union_tables
from trialweave.operators.sizing import sorting_tasks, repartition_for_sorting
from trialweave.plans.lab.containers import SPECIMEN_KEYS
from trialweave.sinks.keyed import KeyedTable
from trialweave.sinks.retention import Retention
from trialweave.sinks.versioned import VersionedTable
from trialweave.sources import vendor_files
from trialweave.sources.tables import SCHEMAS
from trialweave.sources.vendor_files import FILE_KEYS, FILE_ORDER
from trialweave.workspace import materialize

_FILE_TYPE = "struct<file_modified: timestamp_ntz, file_path: string>"
_CONTAINER_SCHEMA = f"""study_id string, specimen_id string, first {_FILE_TYPE}, last {_FILE_TYPE},
    specimen_status string, receipt_date date, files_seen bigint"""
_LEDGER_SCHEMA = "study_id string, file_path string, file_modified timestamp_ntz"


def diff_latest_snapshots(lab_rows: DataFrame) -> DataFrame:
    """Return the specimens added, removed or changed between each study's two latest files.

    Values are compared after cleaning, so formatting differences do not count as changes. Both
    files go through a single aggregation to avoid a join.
    """
    compared_columns = {
        "status": "specimen_status",
        "receipt_date": "receipt_date",
        "shipped_to": "shipped_to",
    }
    snapshot_filters = {"old": col("recency") == 2, "new": col("recency") == 1}
    value_exprs = {
        f"{snapshot}_{name}": F.max(when(in_snapshot, col(column)))
        for name, column in compared_columns.items()
        for snapshot, in_snapshot in snapshot_filters.items()
    }
    differences = [
        ~col(f"old_{name}").eqNullSafe(col(f"new_{name}")) for name in compared_columns
    ]
    change_kind = (
        when(~col("in_old"), "added")
        .when(~col("in_new"), "removed")
        .when(greatest(*differences), "changed")
    )
    recent_files = vendor_files.get_recent_files(
        vendor_files.get_distinct_files(lab_rows), 2
    )
    return (
        vendor_files.clean_containers(
            vendor_files.filter_rows_by_files(lab_rows, recent_files)
        )
        .dropna(subset="specimen_id")
        .groupBy(*SPECIMEN_KEYS)
        .agg(
            *[
                bool_or(in_snapshot).alias(f"in_{snapshot}")
                for snapshot, in_snapshot in snapshot_filters.items()
            ],
            *[expr.alias(name) for name, expr in value_exprs.items()],
        )
        .select(*SPECIMEN_KEYS, change_kind.alias("change_kind"), *value_exprs)
        .dropna(subset="change_kind")
    )


class ContainerRegistry:
    """A persistent table of every container that the lab has ever reported.

    A ledger lists the files merged so far and acts as the commit log. It is written last and
    determines which container and quarantine versions are visible, so an interrupted merge can
    safely be retried.

    Containers are range-partitioned by study and specimen, and a merge reads only the ranges of
    studies with new files. ``retention`` does not apply to the quarantine, which is append-only.
    """

    def __init__(
        self, spark: SparkSession, location: str, retention: Retention | None = None
    ):
        self._containers = KeyedTable(
            spark,
            f"{location}/containers",
            _CONTAINER_SCHEMA,
            SPECIMEN_KEYS,
            retention=retention,
        )
        self._quarantine = VersionedTable(
            spark, f"{location}/quarantine", SCHEMAS["lab_containers"]
        )
        self._ledger = VersionedTable(
            spark, f"{location}/merged_files", _LEDGER_SCHEMA, retention
        )

    def merge(self, lab_rows: DataFrame, files: DataFrame | None = None) -> None:
        """Upsert the raw rows of ``files`` (all by default), skipping files already merged.

        The result does not depend on the order of the files or how they are batched.
        """
        committed_version = self._ledger.latest_version()
        files = vendor_files.get_distinct_files(lab_rows) if files is None else files
        merged_files = self._ledger.read()
        new_files = materialize(files.join(merged_files, list(FILE_KEYS), "left_anti"))
        if new_files.isEmpty():
            return
        new_rows = vendor_files.filter_rows_by_files(lab_rows, new_files)
        candidate_rows = self._containers.read_layers(committed_version, near=new_files)
        affected_rows = join_lookup(
            candidate_rows, new_files, ["study_id"], "left_semi"
        )
        self._containers.upsert(
            _merge_containers(affected_rows, new_rows), committed_version + 1
        )
        rows_without_id = new_rows.filter(vendor_files.build_raw_specimen_id().isNull())
        self._quarantine.write(rows_without_id, committed_version + 1)
        self._ledger.write(union_tables(merged_files, new_files), committed_version + 1)

    def containers(self) -> DataFrame:
        """Return each container's latest state, ``withdrawn`` if absent from the current file."""
        current_files = vendor_files.get_current_files(self._ledger.read()).select(
            "study_id", struct(*FILE_ORDER).alias("current")
        )
        stored = self._containers.read(self._ledger.latest_version())
        return join_lookup(stored, current_files, ["study_id"], "inner").select(
            *SPECIMEN_KEYS,
            "specimen_status",
            "receipt_date",
            col("first.file_path").alias("first_file"),
            col("last.file_path").alias("last_file"),
            "files_seen",
            (col("last") != col("current")).alias("withdrawn"),
        )

    def quarantine(self) -> DataFrame:
        """Return the raw rows from merged files that have no specimen id."""
        committed_versions = range(1, self._ledger.latest_version() + 1)
        return self._quarantine.read_versions(committed_versions).drop("version_number")


def _merge_containers(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Compute the new state of every container that appears in ``delivered``.

    ``stored`` may hold older versions of a container alongside the latest, which is cumulative.

    Rows are pre-aggregated to one per container, file and input split, so that a heavily duplicated
    id does not skew a single task.
    """
    n_tasks = sorting_tasks(delivered)
    cleaned = (
        vendor_files.clean_containers(delivered)
        .dropna(subset="specimen_id")
        .select(*SPECIMEN_KEYS, *FILE_ORDER, "specimen_status", "receipt_date")
        .withColumn("split", spark_partition_id())
    )
    updates = (
        repartition_for_sorting(cleaned, [*SPECIMEN_KEYS, "split"], n_tasks)
        .groupBy(*SPECIMEN_KEYS, "split", *FILE_ORDER)
        .agg(F.max(struct("specimen_status", "receipt_date")).alias("report"))
        .select(
            *SPECIMEN_KEYS,
            struct(*FILE_ORDER).alias("first"),
            struct(*FILE_ORDER).alias("last"),
            "report.*",
            lit(True).alias("is_new"),
        )
    )
    new_file_count = count_distinct(when(col("is_new"), col("last")))
    return (
        repartition_for_sorting(
            union_tables(stored, updates),
            SPECIMEN_KEYS,
            n_tasks + sorting_tasks(stored) - 1,
        )
        .groupBy(*SPECIMEN_KEYS)
        .agg(
            F.min("first").alias("first"),
            F.max(struct("last", "specimen_status", "receipt_date")).alias("latest"),
            (zeroifnull(F.max("files_seen")) + new_file_count).alias("files_seen"),
            bool_or("is_new").alias("is_new"),
        )
        .filter("is_new")
        .select(*SPECIMEN_KEYS, "first", "latest.*", "files_seen")
    )
