"""Entry points that connect each streaming job to its sources.

New Parquet files for a raw table arrive in ``<arrivals>/<table name>``. Each stream stores its
output table and checkpoint under ``location``. ``tables`` is the directory of static input tables.
"""

from pyspark.sql import SparkSession

from trialweave.plans.slides.inventory import cast_sheet_columns
from trialweave.settings import FILES_PER_BATCH, IMAGE_MOUNT, LIBRARY_PREFIX
from trialweave.sources.tables import read_table
from trialweave.streaming import landing, slides, trial
from trialweave.streaming.runner import PersistedStream, read_arrivals


def stream_daily_scans(
    spark: SparkSession,
    arrivals: str,
    location: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> PersistedStream:
    """Maintain daily scan throughput per slide type, including scans that arrive months late."""
    return slides.build_daily_scans_stream(
        read_arrivals(spark, arrivals, "slides", files_per_batch), location
    )


def stream_slide_inventory(
    spark: SparkSession,
    arrivals: str,
    location: str,
    *,
    tables: str,
    prefix: str = LIBRARY_PREFIX,
    mount: str = IMAGE_MOUNT,
    files_per_batch: int = FILES_PER_BATCH,
) -> PersistedStream:
    """Maintain a table of each slide's latest scan and its file size as scans arrive."""
    scans_df = read_arrivals(spark, arrivals, "slides", files_per_batch)
    files_df = read_table(spark, tables, "slide_files")
    return slides.build_latest_scans_stream(scans_df, files_df, location, prefix, mount)


def stream_unseen_scans(
    spark: SparkSession,
    arrivals: str,
    location: str,
    *,
    tables: str,
    prefix: str = LIBRARY_PREFIX,
    files_per_batch: int = FILES_PER_BATCH,
) -> PersistedStream:
    """Queue each incoming scan that is missing from the inventory sheet, exactly once."""
    scans_df = read_arrivals(spark, arrivals, "slides", files_per_batch)
    inventory_df = cast_sheet_columns(read_table(spark, tables, "slide_inventory"))
    return slides.build_new_scan_queue_stream(scans_df, inventory_df, location, prefix)


def stream_scan_file_match(
    spark: SparkSession,
    arrivals: str,
    location: str,
    *,
    mount: str = IMAGE_MOUNT,
    max_lateness_days: int | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> PersistedStream:
    """Join incoming scans to incoming image files written within a day after the scan."""
    scans_df = read_arrivals(spark, arrivals, "slides", files_per_batch)
    files_df = read_arrivals(spark, arrivals, "slide_files", files_per_batch)
    return slides.build_scan_file_pairs_stream(
        scans_df, files_df, location, mount, max_lateness_days
    )


def stream_subject_status(
    spark: SparkSession,
    arrivals: str,
    location: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> PersistedStream:
    """Maintain the status implied by each subject's latest visit as visits arrive."""
    visits_df = read_arrivals(spark, arrivals, "visits", files_per_batch)
    return trial.build_implied_status_stream(visits_df, location)


def stream_container_milestones(
    spark: SparkSession,
    arrivals: str,
    location: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> PersistedStream:
    """Record when each container was first and last reported in each status."""
    lab_df = read_arrivals(spark, arrivals, "lab_containers", files_per_batch)
    return trial.build_container_milestones_stream(lab_df, location)


def stream_current_files(
    spark: SparkSession,
    arrivals: str,
    location: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> PersistedStream:
    """Maintain a catalog of each dataset's current snapshot and column count as files arrive."""
    files_df = read_arrivals(spark, arrivals, "landing_files", files_per_batch)
    return landing.build_file_catalog_stream(files_df, location)


def stream_feed_ingest(
    spark: SparkSession,
    arrivals: str,
    location: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> PersistedStream:
    """Ingest each incoming feed file once into a typed table, quarantining malformed records."""
    files_df = read_arrivals(spark, arrivals, "landing_files", files_per_batch)
    return landing.build_feed_ingest_stream(files_df, location)
