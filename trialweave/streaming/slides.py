"""Streaming queries over slide scans."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode

from trialweave.functions.dates import seconds_between
from trialweave.operators.joins import join_lookup
from trialweave.operators.ranking import latest_per_key
from trialweave.operators.reshape import union_tables
from trialweave.plans.slides.scans import filter_library_scans
from trialweave.plans.slides.share import images_by_scan_path
from trialweave.sinks.keyed import KeyedTable
from trialweave.streaming.runner import Lookup, PersistedStream
from trialweave.workspace import new_scratch_path

# Maximum delay between a scan and the write of its image file.
MAX_FILE_DELAY = timedelta(days=1)


def build_daily_scans_stream(scans_df: DataFrame, location: str) -> PersistedStream:
    """Aggregate scan throughput by day and slide type, with no cutoff for late-arriving scans."""
    daily_df = (
        scans_df.dropna(subset="scan_date")
        .groupBy(col("scan_date").cast("date").alias("scan_day"), "slide_type")
        .agg(
            count("*").alias("scans"),
            count_if(col("barcode").isNull()).alias("unlabelled_scans"),
            F.min("scan_date").alias("first_scan"),
            F.max("scan_date").alias("last_scan"),
        )
    )
    return PersistedStream(daily_df, location, keys=["scan_day", "slide_type"])


def build_latest_scans_stream(
    scans_df: DataFrame, files_df: DataFrame, location: str, prefix: str, mount: str
) -> PersistedStream:
    """Upsert each slide's latest scan that has an image in the static ``files_df``, with its size.

    A micro-batch reads only the key ranges of its paths and writes only to those of its barcodes.
    """
    images_df = images_by_scan_path(files_df, mount).select("file_path", "size_bytes")
    size_lookup = _build_range_partitioned_lookup(images_df, ["file_path"])
    scan_columns = ["barcode", "slide_id", "scan_date", "file_path"]
    order_by = ["scan_date", "slide_id"]

    def get_latest_scans(batch_df: DataFrame, table_lookup: Lookup | None) -> DataFrame:
        latest_per_path_df = latest_per_key(
            batch_df, ["barcode", "file_path"], order_by
        )
        matched_df = join_lookup(
            latest_per_path_df, size_lookup(batch_df), ["file_path"], "inner"
        )
        return latest_per_key(matched_df, ["barcode"], order_by)

    library_scans_df = filter_library_scans(scans_df, prefix).select(*scan_columns)
    return PersistedStream(
        library_scans_df,
        location,
        keys=["barcode"],
        order=order_by,
        prepare=get_latest_scans,
    )


def build_new_scan_queue_stream(
    scans_df: DataFrame, inventory_df: DataFrame, location: str, prefix: str
) -> PersistedStream:
    """Queue each (barcode, scan time) pair missing from the typed ``inventory_df`` exactly once.

    The inventory and the queue are range-partitioned by scan time. A micro-batch reads only the
    ranges that contain its scans, so its cost does not grow with the scan history.
    """
    join_keys = ["barcode", "scan_date"]
    range_keys = ["scan_date", "barcode"]
    inventory_lookup = _build_range_partitioned_lookup(
        inventory_df.select(*join_keys).dropna().distinct(), range_keys
    )

    def filter_new_scans(batch_df: DataFrame, queue_lookup: Lookup | None) -> DataFrame:
        existing_df = (
            inventory_lookup(batch_df)
            if queue_lookup is None
            else union_tables(inventory_lookup(batch_df), queue_lookup(batch_df))
        )
        return batch_df.distinct().join(existing_df, join_keys, "left_anti")

    scan_keys_df = filter_library_scans(scans_df, prefix).select(*join_keys).dropna()
    return PersistedStream(
        scan_keys_df, location, keys=range_keys, prepare=filter_new_scans
    )


def build_scan_file_pairs_stream(
    scans_df: DataFrame,
    files_df: DataFrame,
    location: str,
    mount: str,
    max_lateness_days: int | None = None,
) -> PersistedStream:
    """Join scans to images written within a day after the scan, regardless of arrival order.

    Each image is exploded into one row for each of its two possible scan days. Adding the day to
    the join key reduces skew from paths that are rescanned many times.

    By default the stream-stream join keeps every row in state in case a match arrives later.
    ``max_lateness_days`` sets a watermark that bounds the state but drops rows arriving after it.
    """
    scanned_at = col("scan_date")
    modified_at = col("modified_at")
    candidate_days = array(
        _truncate_to_day(modified_at - MAX_FILE_DELAY), _truncate_to_day(modified_at)
    )
    scans_df = scans_df.dropna(subset="scan_date").select(
        "slide_id",
        "barcode",
        scanned_at,
        "file_path",
        _truncate_to_day(scanned_at).alias("day"),
    )
    images_df = images_by_scan_path(files_df, mount).select(
        "file_path", modified_at, "size_bytes", explode(candidate_days).alias("day")
    )
    if max_lateness_days is not None:
        # Pad the watermark, because ``day`` can be up to two days before the row's timestamp.
        watermark_delay = f"{max_lateness_days + 2} days"
        scans_df = scans_df.withWatermark("day", watermark_delay)
        images_df = images_df.withWatermark("day", watermark_delay)
    matched_df = (
        scans_df.join(images_df, ["file_path", "day"])
        .filter(modified_at.between(scanned_at, scanned_at + MAX_FILE_DELAY))
        .withColumn("delay_seconds", seconds_between(scanned_at, modified_at))
        .drop("file_path", "day")
    )
    return PersistedStream(matched_df, location)


def _build_range_partitioned_lookup(df: DataFrame, keys: Sequence[str]) -> Lookup:
    """Write a static table with one row per key and return a lookup for use in micro-batches."""
    spark = df.sparkSession
    table = KeyedTable(spark, new_scratch_path(spark, "lookup"), df.schema, keys)
    table.upsert(df, version=1)
    return partial(table.read_layers, 1)


def _truncate_to_day(timestamp: Column) -> Column:
    """Truncate to midnight and cast to ``timestamp``, the only type that supports watermarks."""
    return timestamp.cast("date").cast("timestamp")
