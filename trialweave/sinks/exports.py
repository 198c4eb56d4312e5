"""CSV exports and per-study extracts, written to fixed paths for downstream consumers."""

import re
from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    replace,
    url_encode,
    when,
)
from pyspark.sql.types import StructType

from trialweave import folders
from trialweave.operators.ranges import deal_in_order, detail_join_keys
from trialweave.operators.sizing import estimate_input_bytes, sorting_tasks
from trialweave.session import WIDE_ROW_SETTINGS, session_settings
from trialweave.sources.delimited import CSV_DIALECT
from trialweave.workspace import materialize, temporary_steps

# Write timestamps as plain date-time strings so they parse the same way as those in vendor files.
_CSV_OPTIONS = {
    **CSV_DIALECT,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "multiLine": "true",
}

# Omit the format pattern on read so that Spark uses its faster date and timestamp parser.
_CSV_READ_OPTIONS = {**CSV_DIALECT, "preferDate": "false", "multiLine": "true"}

_EXPORTED_NAME = re.compile(r"part-.*\.csv|_SUCCESS|_temporary|\..*\.crc")

# Spark's partition directory value for null or empty strings.
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Minimum and maximum compressed input bytes per task that sorts and writes part of an extract.
_STORED_BYTES_PER_WRITER = (256 * 1024, 32 * 1024 * 1024)
_MAX_WRITERS = 20_000

# Range bounds come from a sample, so the largest partition can be 1.5 times the average size.
_RANGE_HEADROOM = 1.5


def export_csv(rows: DataFrame, location: str) -> None:
    """Overwrite the directory ``location`` with ``rows`` as CSV files, each with a header.

    Raises ``FileExistsError`` if the directory contains anything other than a previous export, so
    that a wrong path does not cause data loss.
    """
    existing_names = folders.list_names(rows.sparkSession, location)
    if not all(_EXPORTED_NAME.fullmatch(name) for name in existing_names):
        raise FileExistsError(f"{location} holds files that are not part of an export")
    rows.write.mode("overwrite").options(**_CSV_OPTIONS).csv(location)


def is_fresh(modified_col: str, run_date: date) -> Column:
    """Check whether an upstream file was modified on ``run_date``, meaning its job ran that day."""
    return col(modified_col).cast("date") == run_date


class StudyExtractStore:
    """Store of per-study extracts, partitioned by ``extract_study=<lowercase study ID>``.

    A second partition level holds the case-sensitive ID, which separates studies that differ only
    in case. Partition values are percent-encoded, so any ID is safe on any file system.
    ``csv_compression`` is the name of a Spark CSV compression codec, such as ``gzip``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        file_format: str = "parquet",
        csv_compression: str = "none",
    ):
        self._spark = spark
        self._location = location
        self._format = file_format
        csv_options = {**_CSV_OPTIONS, "compression": csv_compression}
        self._options = csv_options if file_format == "csv" else {}

    def unpublished(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose study has no extract yet, using only a directory listing."""
        partitions = list(
            folders.find(self._spark, self._location, "extract_study=*/spelling=*")
        )
        if not partitions:
            return rows
        published = self._spark.createDataFrame(pa.table({"_folder": partitions}))
        return rows.join(published, _folder() == col("_folder"), "left_anti")

    def publish(self, rows: DataFrame, order: Sequence[str] = ()) -> None:
        """Overwrite the partitions of the studies in ``rows``, leaving other studies unchanged.

        Each file is sorted by ``order``.
        """
        partition_cols = _address()
        (
            rows.withColumns(partition_cols)
            .sortWithinPartitions(*partition_cols, *order)
            .write.mode("overwrite")
            .options(partitionOverwriteMode="dynamic", **self._options)
            .partitionBy(*partition_cols)
            .save(self._location, self._format)
        )

    def read(
        self, schema: StructType | str, study_ids: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the extracts for ``study_ids`` (default: all), prepending ``extract_study``.

        Partitions of other studies are pruned without being listed or opened.
        """
        # Use a sentinel null value so that quoted empty strings in CSV files are not read as null.
        options = (
            {**_CSV_READ_OPTIONS, "nullValue": "\0\0"} if self._format == "csv" else {}
        )
        reader = self._spark.read.options(**options)
        requested_paths = (
            [self._location] if study_ids is None else self._folders_of(study_ids)
        )
        existing_paths = (
            path for path in requested_paths if folders.exists(self._spark, path)
        )
        if paths := list(map(folders.literally, existing_paths)):
            df = reader.load(paths, self._format, schema, recursiveFileLookup=True)
        else:
            df = self._spark.createDataFrame([], schema).limit(0)
        if study_ids is not None:
            df = df.filter(col("study_id").isin(list(study_ids)))
        return df.select(lower("study_id").alias("extract_study"), "*")

    def publish_sorted(
        self,
        rows: DataFrame,
        order: Sequence[str],
        study_ids: Sequence[str] | None = None,
        *,
        details: DataFrame | None = None,
        is_stored: bool = False,
        n_rows: int | None = None,
    ) -> DataFrame:
        """Publish ``rows`` sorted across each study's files, and return the published data.

        ``order`` must start with the study ID. The rows are materialized once, then
        range-partitioned on a sample of the sort columns, so a large study is sorted and written by
        many tasks. Extracts are wide, so ``WIDE_ROW_SETTINGS`` apply until the write completes.

        Set ``is_stored`` to skip materialization when ``rows`` is cheap to re-read. ``details`` is
        joined in the write tasks; see :func:`~trialweave.operators.ranges.deal_in_order`. If the
        resulting row count is known, pass it as ``n_rows`` to avoid a count.
        """
        with temporary_steps(self._spark), session_settings(
            self._spark, WIDE_ROW_SETTINGS
        ):
            materialized = rows if is_stored else materialize(rows)
            n_writers = _estimate_writer_count(materialized, order, details, n_rows)
            self.publish(deal_in_order(materialized, order, n_writers, details), order)
        return self.read(rows.schema, study_ids).drop("extract_study")

    def _folders_of(self, study_ids: Sequence[str]) -> list[str]:
        studies = pa.table({"study_id": pa.array(study_ids, pa.string())})
        partitions = self._spark.createDataFrame(studies).select(_folder()).collect()
        return sorted({f"{self._location}/{partition}" for (partition,) in partitions})


def _address() -> dict[str, Column]:
    study_id = col("study_id")
    return {
        "extract_study": url_encode(lower(study_id)),
        "spelling": url_encode(study_id),
    }


def _folder() -> Column:
    """Build the escaped partition path that Spark writes for the :func:`_address` columns."""

    def format_partition(name: str, value: Column) -> Column:
        for character in "%*":
            value = replace(value, lit(character), lit(f"%{ord(character):X}"))
        return concat(lit(f"{name}="), when(value != "", value).otherwise(_NO_VALUE))

    return concat_ws("/", *[format_partition(*item) for item in _address().items()])


def _estimate_writer_count(
    df: DataFrame, order: Sequence[str], details: DataFrame | None, n_rows: int | None
) -> int:
    size = estimate_input_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    min_bytes, max_bytes = _STORED_BYTES_PER_WRITER
    sort_tasks = sorting_tasks(df, n_rows)
    if n_rows is not None:
        sort_tasks = int(sort_tasks * _RANGE_HEADROOM)
    elif sort_tasks > 1 and details is not None:
        key_counts = details.groupBy(*detail_join_keys(details, order)).count()
        sort_tasks = round(sort_tasks * (key_counts.agg(avg("count")).first()[0] or 1))
    return min(
        max(min(size // min_bytes + 1, cores), size // max_bytes, sort_tasks),
        _MAX_WRITERS,
    )
