"""Measure data loss between superseded snapshots and each dataset's current snapshot."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    col,
    concat_ws,
    count,
    get,
    greatest,
    lit,
    sha2,
    size,
    to_json,
    transform,
    unhex,
    zeroifnull,
)

from trialweave.functions.csv_text import cell_at
from trialweave.functions.text import is_present
from trialweave.operators.joins import join_lookup
from trialweave.operators.ranking import latest_per_key
from trialweave.sources import landing as zone
from trialweave.workspace import materialize

_RECORD_KEYS = ["dataset", "paired", "digest"]
_COUNT_COLUMNS = ["record_count", "lost_records", "dropped_cells"]


def measure_snapshot_loss(landing: DataFrame) -> DataFrame:
    """Count the records and cells in each superseded snapshot that the current snapshot lacks.

    Columns are matched by label, with duplicate labels matched left to right. Each current record
    matches at most one record per superseded file, and must equal it on all shared columns.
    Unmatched records count as ``lost_records``; with no shared columns, every record does.
    ``dropped_cells`` counts the non-missing values in unmatched columns. ``is_covered`` is true
    when both counts are zero, meaning the file can be archived.

    Records are compared by SHA-256. Current records are hashed once per distinct set of shared
    columns in their dataset, rather than once per superseded file.
    """
    superseded = materialize(_align_columns(landing))
    positions = col("positions")
    cells = col("cells")

    headers = superseded.select("file_path", "paired", "positions", "width")
    shared_cells = col("shared")
    present_count = size(F.filter(F.slice(cells, 1, col("width")), is_present))
    superseded_records = (
        zone.records(
            zone.select_listed_snapshots(landing, headers), "dataset", *headers.columns
        )
        .withColumn(
            "shared", transform(positions, lambda position: cell_at(cells, position))
        )
        .withColumn("digest", _hash_cells(shared_cells))
        .groupBy("file_path", *_RECORD_KEYS)
        .agg(
            count("*").alias("copies"),
            F.sum(present_count - size(array_compact(shared_cells))).alias(
                "dropped_cells"
            ),
        )
    )
    unmatched_count = greatest(col("copies") - zeroifnull("covers"), lit(0))
    loss_counts = (
        join_lookup(
            superseded_records,
            _count_current_matches(landing, superseded),
            _RECORD_KEYS,
        )
        .groupBy("file_path")
        .agg(F.sum("copies"), F.sum(unmatched_count), F.sum("dropped_cells"))
        .toDF("file_path", *_COUNT_COLUMNS)
    )
    return (
        superseded.join(loss_counts, "file_path", "left")
        .fillna(0, _COUNT_COLUMNS)
        .select(
            *["file_path", "dataset", "current_path", "record_count"],
            size("paired").alias("shared_columns"),
            *["lost_records", "dropped_cells"],
            (greatest("lost_records", "dropped_cells") == 0).alias("is_covered"),
        )
    )


def _align_columns(landing: DataFrame) -> DataFrame:
    """Locate shared columns in the current (``paired``) and superseded (``positions``) headers."""

    def disambiguate_label(label: Column, index: Column) -> Column:
        prior_occurrences = F.filter(
            F.slice("labels", 1, index), lambda other: other == label
        )
        return concat_ws(":", size(prior_occurrences), label)

    def to_superseded_position(position: Column) -> Column:
        return array_position("columns", get("current_columns", position - 1))

    columns = transform("labels", disambiguate_label).alias("columns")
    headers = materialize(
        zone.headers(landing).select("dataset", *zone.SNAPSHOT_ORDER, columns)
    )
    current = latest_per_key(headers, ["dataset"], zone.SNAPSHOT_ORDER).drop(
        "modified_at"
    )
    current_positions = transform("current_columns", lambda _, index: index + 1)
    return (
        join_lookup(
            headers,
            current.toDF("dataset", "current_path", "current_columns"),
            ["dataset"],
        )
        .filter(col("file_path") != col("current_path"))
        .withColumn(
            "paired",
            F.filter(current_positions, lambda pos: to_superseded_position(pos) > 0),
        )
        .select(
            *["file_path", "dataset", "current_path", "paired"],
            transform("paired", to_superseded_position).alias("positions"),
            size("columns").alias("width"),
        )
    )


def _count_current_matches(landing: DataFrame, superseded: DataFrame) -> DataFrame:
    """Count current records per dataset, set of shared columns and digest, as ``covers``."""
    column_sets = superseded.filter(size("paired") > 0).select(
        "dataset", "current_path", "paired"
    )
    current_files = column_sets.select(
        col("current_path").alias("file_path")
    ).distinct()
    current_records = zone.records(
        zone.select_listed_snapshots(landing, current_files), "dataset"
    )
    shared_cells = transform("paired", lambda position: cell_at("cells", position))
    return (
        join_lookup(current_records, column_sets.distinct(), ["dataset"], "inner")
        .withColumn("digest", _hash_cells(shared_cells))
        .groupBy(*_RECORD_KEYS)
        .agg(count("*").alias("covers"))
    )


def _hash_cells(cells: Column) -> Column:
    return unhex(sha2(to_json(cells), 256))
