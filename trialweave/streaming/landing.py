"""Streaming queries over files in the landing zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    least,
    lit,
    posexplode,
    struct,
    when,
)

from trialweave.functions.csv_text import cell_at, record_texts, split_cells
from trialweave.functions.dates import parse_date
from trialweave.functions.paths import file_date
from trialweave.functions.text import normalize_id
from trialweave.sources import landing as zone
from trialweave.streaming.runner import PersistedStream

FEED_ROOT = "feeds"

# Header labels of a feed file. The reading column is optional.
REQUIRED_FEED_LABELS = ("subject", "date")
READING_LABEL = "reading"


def build_file_catalog_stream(landing_df: DataFrame, location: str) -> PersistedStream:
    """Maintain each dataset's current snapshot, its column count and the total snapshot count."""
    snapshot = struct(*zone.SNAPSHOT_ORDER, array_size("labels").alias("column_count"))
    catalog_df = (
        zone.headers(landing_df)
        .select("dataset", snapshot.alias("snapshot"))
        .groupBy("dataset")
        .agg(F.max("snapshot").alias("current"), count("*").alias("snapshots"))
        .select(
            "dataset",
            "current.file_path",
            "current.modified_at",
            "current.column_count",
            "snapshots",
        )
    )
    return PersistedStream(catalog_df, location, keys=["dataset"])


def build_feed_ingest_stream(
    landing_df: DataFrame, location: str, *, feed_root: str = FEED_ROOT
) -> PersistedStream:
    """Ingest each feed file once, parsing valid records and quarantining the rest.

    Accepted and quarantined rows are two partitions of one sink, so a micro-batch commits to both
    atomically. Read them with :func:`get_accepted_readings` and :func:`get_quarantined_input`.
    """
    files_df = zone.snapshots(
        landing_df.filter(col("file_path").startswith(f"{feed_root}/"))
    )
    labels = {label: label for label in (*REQUIRED_FEED_LABELS, READING_LABEL)}
    positions = col("positions")
    reason = col("reason")
    has_required_labels = (
        least(*[positions[label] for label in REQUIRED_FEED_LABELS]) > 0
    )

    # A file that is missing a required label produces a single row with a null record.
    raw_records = when(has_required_labels, record_texts("file_text")).otherwise(
        array(lit(None))
    )
    records_df = (
        zone.with_labels(files_df)
        .withColumns(
            {
                "positions": zone.get_label_positions(labels),
                "width": array_size("labels"),
            }
        )
        .select(
            "file_path",
            "positions",
            "width",
            posexplode(raw_records).alias("index", "record"),
        )
        .withColumn("cells", split_cells("record"))
        .withColumns({label: cell_at("cells", positions[label]) for label in labels})
        .withColumn("reading_date", parse_date("date"))
    )
    rejection_reason = (
        when(~has_required_labels, "missing_label")
        .when(array_size("cells") != col("width"), "ragged_record")
        .when(col("subject").isNull(), "missing_subject")
        .when(col("date").isNull(), "missing_date")
        .when(col("reading_date").isNull(), "unreadable_date")
    )
    validated_df = records_df.withColumn("reason", rejection_reason).select(
        "file_path",
        when(has_required_labels, col("index") + 1)
        .cast("bigint")
        .alias("record_number"),
        file_date("file_path").alias("file_date"),
        normalize_id("subject").alias("screening_number"),
        "reading_date",
        READING_LABEL,
        reason,
        when(reason.isNotNull(), col("record")).alias("record"),
        when(reason.isNull(), "accepted").otherwise("quarantined").alias("verdict"),
    )
    return PersistedStream(validated_df, location, partition_by=["verdict"])


def get_accepted_readings(ingested_df: DataFrame) -> DataFrame:
    """Return the valid, typed records from the output of :func:`build_feed_ingest_stream`."""
    return ingested_df.filter(col("verdict") == "accepted").drop(
        "reason", "record", "verdict"
    )


def get_quarantined_input(ingested_df: DataFrame) -> DataFrame:
    """Return the quarantined raw records and files, each with its rejection ``reason``."""
    quarantined_df = ingested_df.filter(col("verdict") == "quarantined")
    return quarantined_df.select("file_path", "record_number", "reason", "record")
