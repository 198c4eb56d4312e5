"""Readers for the landing zone, where vendors deliver their files.

The landing zone is represented as a table with one row per file: a relative ``file_path``,
``modified_at``, and either the inline ``file_text`` or the ``location`` and ``size_bytes`` needed
to read it. In the latter case, files are opened only after a job has selected them, and any that
cannot be read in full are reported.

A dataset is a directory directly under a top-level directory, such as
``landing/ZT30137_Inventory``. Its snapshots are the CSV files directly inside it, ordered by
modification time and then path. The latest is the current snapshot.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    lit,
    posexplode,
    sha2,
    split,
    struct,
    substring_index,
    when,
)

from trialweave.functions.base import built_once
from trialweave.functions.csv_text import header_labels, record_texts, split_cells
from trialweave.operators.joins import join_files
from trialweave.operators.ranking import latest_per_key
from trialweave.operators.sizing import repartition_for_parsing
from trialweave.sinks.reports import report
from trialweave.sources import csv_files, filesystem
from trialweave.sources.tables import read_table
from trialweave.workspace import materialize

SNAPSHOT_ORDER = ("modified_at", "file_path")


def read_landing_zone(
    spark: SparkSession, tables_location: str, root: str | None = None
) -> DataFrame:
    """List the files under ``root``, or read the ``landing_files`` table if no root is given."""
    if root is None:
        return read_table(spark, tables_location, "landing_files")
    files = filesystem.crawl(spark, root)
    return files.select("file_path", "modified_at", "location", "size_bytes")


@built_once
def dataset_name() -> Column:
    """Return the name of the dataset containing the file at any depth, or null if there is none."""
    return when(col("file_path").like("%/%/%"), substring_index("file_path", "/", 2))


def match_dataset_patterns(patterns: Sequence[str]) -> Column:
    """Return whether the dataset name matches every regex in ``patterns``, ignoring case."""
    name = dataset_name()
    return reduce(
        and_, [name.rlike(f"(?i){pattern}") for pattern in patterns], name.isNotNull()
    )


@built_once
def is_dataset_file(ending: str) -> Column:
    """Return whether the file is directly inside a dataset directory and has the suffix ``ending``."""
    return col("file_path").endswith(ending) & (
        array_size(split("file_path", "/")) == 3
    )


def snapshots(landing_df: DataFrame) -> DataFrame:
    """Return all snapshots, historical and current, with a ``dataset`` column."""
    return landing_df.filter(is_dataset_file(".csv")).withColumn(
        "dataset", dataset_name()
    )


def get_current_snapshots(landing_df: DataFrame) -> DataFrame:
    """Return each dataset's current snapshot, selected by time and path before any text is read."""
    listing_df = snapshots(landing_df).select("dataset", *SNAPSHOT_ORDER)
    current_df = latest_per_key(listing_df, ["dataset"], SNAPSHOT_ORDER)
    return select_listed_snapshots(landing_df, current_df.select("file_path"))


def select_listed_snapshots(landing_df: DataFrame, files: DataFrame) -> DataFrame:
    """Return the snapshots whose ``file_path`` is in ``files``, joined with its other columns."""
    return join_files(spread(snapshots(landing_df)), files, ["file_path"])


def headers(landing_df: DataFrame) -> DataFrame:
    """Return all snapshots with their header ``labels`` instead of ``file_text``."""
    return with_labels(snapshots(landing_df)).drop("file_text")


def read_current_headers(landing_df: DataFrame) -> DataFrame:
    """Return each dataset's current snapshot with its ``labels``, without shuffling file text."""
    if "file_text" in landing_df.columns:
        return latest_per_key(headers(landing_df), ["dataset"], SNAPSHOT_ORDER)
    return with_labels(
        latest_per_key(snapshots(landing_df), ["dataset"], SNAPSHOT_ORDER)
    )


def spread(files: DataFrame) -> DataFrame:
    """Repartition files with inline text for parsing. Others are repartitioned when they are read."""
    return (
        repartition_for_parsing(files, "file_path")
        if "file_text" in files.columns
        else files
    )


def with_text(files: DataFrame) -> DataFrame:
    """Add each file's full ``file_text`` and a ``read_error``. The text is null if the read fails."""
    if "file_text" in files.columns:
        return spread(files).withColumn("read_error", lit(None).cast("string"))
    return _materialize_and_report_errors(
        filesystem.read_texts(files, "location", "file_text")
    )


def with_digest(files: DataFrame) -> DataFrame:
    """Add the SHA-256 of each file as ``digest``."""
    if "file_text" in files.columns:
        return spread(files).withColumn("digest", sha2("file_text", 256))
    return _materialize_and_report_errors(
        filesystem.read_digests(files, "location", "digest")
    ).drop("read_error")


def with_labels(files: DataFrame) -> DataFrame:
    """Add the cells of each file's header as ``labels``."""
    if "file_text" in files.columns:
        return files.withColumn("labels", header_labels("file_text"))
    return _materialize_and_report_errors(
        csv_files.read_headers(files, "location", "labels")
    ).drop("read_error")


def get_label_positions(labels_by_name: Mapping[str, str]) -> Column:
    """Return a struct mapping each name to its label's first position in the ``labels`` column.

    Positions are 1-based, and 0 means the label is absent.
    """
    return struct(
        *[
            array_position("labels", label).alias(name)
            for name, label in labels_by_name.items()
        ]
    )


def records(files: DataFrame, *keep: str) -> DataFrame:
    """Return one row per CSV record, with the ``keep`` columns, ``record_number`` and ``cells``."""
    if "file_text" not in files.columns:
        locations_df = files.select(
            *dict.fromkeys([*keep, "file_path", "location", "size_bytes"])
        )
        records_df = _materialize_and_report_errors(
            csv_files.read_records(locations_df, "location", "_record")
        )
        return records_df.filter(col("read_error").isNull()).select(*keep, "_record.*")
    exploded_df = files.select(
        *keep, posexplode(record_texts("file_text")).alias("_index", "_record")
    )
    record_number = (col("_index") + 1).cast("bigint")
    return exploded_df.select(
        *keep,
        record_number.alias("record_number"),
        split_cells("_record").alias("cells"),
    )


def _materialize_and_report_errors(results_df: DataFrame) -> DataFrame:
    """Materialize the read results to avoid reopening files, and report any read errors."""
    results_df = materialize(results_df)
    failed_df = results_df.filter(col("read_error").isNotNull()).select(
        "file_path", "read_error"
    )
    if not failed_df.isEmpty():
        report(failed_df.distinct(), "unreadable files")
    return results_df
