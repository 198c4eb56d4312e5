"""Pathology slide jobs.

``tables`` is the input table directory. ``mount`` is the mount point of the image share; with
``crawl``, files are listed from the share instead of read from the ``slide_files`` table. Jobs
that persist data write under ``output``, which defaults to a new shared scratch directory. With
``keep_versions``, they also delete the older versions that this application wrote there.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_first

from trialweave.operators.ordering import add_row_numbers
from trialweave.plans.slides import inventory, magnification, properties, scans, share
from trialweave.settings import (
    IMAGE_MOUNT,
    LIBRARY_PREFIX,
    RUN_DATE,
    TRAINING_CUTOFF,
    VIEWER_BASE,
)
from trialweave.sinks.retention import Retention
from trialweave.sinks.versioned import VersionedTable
from trialweave.sources.slide_images import read_image_share, with_magnification
from trialweave.sources.tables import read_table
from trialweave.workspace import new_scratch_path


def latest_slides(
    spark: SparkSession,
    tables: str,
    *,
    prefix: str = LIBRARY_PREFIX,
    viewer_base: str = VIEWER_BASE,
) -> DataFrame:
    """List each slide's last registered scan, newest first, with study, file type and viewer URL."""
    latest = scans.get_last_registered_scans(_read_library_scans(spark, tables, prefix))
    sort_order = [desc_nulls_first("scan_date"), "barcode"]
    return add_row_numbers(
        scans.enrich_scans(latest, viewer_base), sort_order, "row_position", start=1
    )


def recent_scans(
    spark: SparkSession,
    tables: str,
    *,
    run_date: date = RUN_DATE,
    lookback_days: int = 2,
    prefix: str = LIBRARY_PREFIX,
) -> DataFrame:
    """List the slides whose last registered scan falls within the lookback window."""
    library_scans = _read_library_scans(spark, tables, prefix).select(
        "barcode", "slide_id", "scan_date", "file_path"
    )
    return scans.filter_recent_scans(
        scans.get_last_registered_scans(library_scans), run_date, lookback_days
    )


def slide_rescan_history(
    spark: SparkSession, tables: str, *, prefix: str = LIBRARY_PREFIX
) -> DataFrame:
    """List each rescanned slide's history, showing where the latest scans by ID and date differ."""
    return scans.build_rescan_history(_read_library_scans(spark, tables, prefix))


def slide_tissue_gaps(
    spark: SparkSession, tables: str, *, prefix: str = LIBRARY_PREFIX
) -> DataFrame:
    """Find animals missing a slide for a tissue that most animals in the same request have."""
    return scans.find_missing_tissues(_read_library_scans(spark, tables, prefix))


def slide_file_catalog(
    spark: SparkSession, tables: str, *, mount: str = IMAGE_MOUNT, crawl: bool = False
) -> DataFrame:
    """Catalog every file on the image share with its name, type, size and modification time."""
    return share.catalog(_read_files(spark, tables, mount, crawl), mount)


def slide_folder_sizes(
    spark: SparkSession, tables: str, *, mount: str = IMAGE_MOUNT, crawl: bool = False
) -> DataFrame:
    """Compute the recursive file count and total size of every folder on the image share."""
    return share.compute_folder_sizes(_read_files(spark, tables, mount, crawl), mount)


def slide_duplicate_files(
    spark: SparkSession, tables: str, *, mount: str = IMAGE_MOUNT, crawl: bool = False
) -> DataFrame:
    """Find likely duplicate slide images so that their storage can be reclaimed."""
    return share.find_duplicate_images(_read_files(spark, tables, mount, crawl))


def slide_file_audit(
    spark: SparkSession, tables: str, *, mount: str = IMAGE_MOUNT, crawl: bool = False
) -> DataFrame:
    """Find scans with a missing or unusable file, and orphaned images that no scan references."""
    slides = read_table(spark, tables, "slides")
    return share.audit_files(slides, _read_files(spark, tables, mount, crawl), mount)


def slide_storage_summary(
    spark: SparkSession, tables: str, *, mount: str = IMAGE_MOUNT, crawl: bool = False
) -> DataFrame:
    """Summarize image storage by study and file type, including usage by superseded scans."""
    slides = read_table(spark, tables, "slides")
    return share.summarize_storage(
        slides, _read_files(spark, tables, mount, crawl), mount
    )


def slide_magnification(
    spark: SparkSession,
    tables: str,
    *,
    mount: str = IMAGE_MOUNT,
    crawl: bool = False,
    any_format: bool = False,
) -> DataFrame:
    """Read the scanning magnification of every image from its header.

    With ``any_format``, lens tags, XML and INI headers, sidecar files and SQLite files are parsed
    in addition to TIFF descriptions.
    """
    files = _read_files(spark, tables, mount, crawl)
    measured_images = _make_measure_fn(files, any_format)(share.images(files))
    return measured_images.select("file_path", "max_magnification", "outcome")


def slide_vendor_format_properties(
    spark: SparkSession, tables: str, *, mount: str = IMAGE_MOUNT, crawl: bool = False
) -> DataFrame:
    """Extract all scanner properties from image headers and sidecar files, one row per property."""
    files = _read_files(spark, tables, mount, crawl)
    return properties.extract_scanner_properties(share.images(files), files)


def magnification_model(
    spark: SparkSession,
    tables: str,
    *,
    cutoff: date = TRAINING_CUTOFF,
    mount: str = IMAGE_MOUNT,
    crawl: bool = False,
) -> DataFrame:
    """Predict each image's magnification from its size and type, for use when headers lack it."""
    images = share.images(_read_files(spark, tables, mount, crawl))
    return magnification.predict_magnification(images, cutoff)


def inventory_sheet_import(
    spark: SparkSession,
    tables: str,
    *,
    export: str | None = None,
    delimiter: str = ",",
    output: str | None = None,
) -> DataFrame:
    """Import the raw inventory sheet into a typed table, converting spreadsheet serial dates.

    If ``export`` is set, read that delimited file (with a header row) instead of the input table.
    """
    if export is None:
        sheet = read_table(spark, tables, "slide_inventory")
    else:
        sheet = inventory.read_sheet_export(spark, export, delimiter)
    store = inventory.SlideInventory(
        spark, output or new_scratch_path(spark, "slide-inventory")
    )
    store.import_sheet(sheet)
    return store.read()


def inventory_row_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """Sort and number the inventory sheet, ranking each barcode's rows newest first."""
    return inventory.add_sheet_row_numbers(_read_typed_sheet(spark, tables))


def unseen_scans(
    spark: SparkSession,
    tables: str,
    *,
    prefix: str = LIBRARY_PREFIX,
    mount: str = IMAGE_MOUNT,
    crawl: bool = False,
) -> DataFrame:
    """Find the latest scans missing from the inventory sheet, and flag which can be ingested."""
    library_scans = _read_library_scans(spark, tables, prefix)
    files = _read_files(spark, tables, mount, crawl)
    return inventory.find_new_scans(
        library_scans, _read_typed_sheet(spark, tables), files, mount
    )


def slide_inventory_refresh(
    spark: SparkSession,
    tables: str,
    *,
    prefix: str = LIBRARY_PREFIX,
    viewer_base: str = VIEWER_BASE,
    mount: str = IMAGE_MOUNT,
    crawl: bool = False,
    any_format: bool = False,
    output: str | None = None,
    keep_versions: int | None = None,
) -> DataFrame:
    """Upsert new scans, with size and magnification, into the inventory stored at ``output``.

    The first run imports the inventory sheet. For ``any_format``, see :func:`slide_magnification`.
    """
    location = output or new_scratch_path(spark, "slide-inventory")
    store = inventory.SlideInventory(spark, location, Retention.keeping(keep_versions))
    if not store.exists():
        store.import_sheet(read_table(spark, tables, "slide_inventory"))
    library_scans = _read_library_scans(spark, tables, prefix)
    files = _read_files(spark, tables, mount, crawl)
    store.refresh(
        library_scans, files, mount, viewer_base, _make_measure_fn(files, any_format)
    )
    return store.read()


def slide_inventory_audit(
    spark: SparkSession,
    tables: str,
    *,
    prefix: str = LIBRARY_PREFIX,
    viewer_base: str = VIEWER_BASE,
    mount: str = IMAGE_MOUNT,
    crawl: bool = False,
) -> DataFrame:
    """Find inventory cells that do not match the slide database or the images.

    A refresh only ingests new scans, so it does not detect stored rows that have gone stale.
    """
    library_scans = _read_library_scans(spark, tables, prefix).select(
        "slide_id", *inventory.SCAN_COLUMNS
    )
    latest = scans.enrich_scans(
        scans.get_last_registered_scans(library_scans), viewer_base
    )
    sheet = read_table(spark, tables, "slide_inventory")
    return inventory.audit_sheet(
        sheet, latest, _read_files(spark, tables, mount, crawl), mount
    )


def slide_inventory_versions(
    spark: SparkSession,
    tables: str,
    *,
    cutoffs: Sequence[date] = (date(2022, 1, 1), date(2023, 1, 1), RUN_DATE, RUN_DATE),
    prefix: str = LIBRARY_PREFIX,
    output: str | None = None,
    keep_versions: int | None = None,
) -> DataFrame:
    """Write one version of the per-slide scan log per cutoff, recording what each version changed.

    Versions already committed under ``output`` are skipped.
    """
    location = output or new_scratch_path(spark, "scan-log")
    retention = Retention.keeping(keep_versions)
    scan_log = VersionedTable(spark, location, inventory.SCAN_LOG_SCHEMA, retention)
    library_scans = _read_library_scans(spark, tables, prefix)
    for cutoff in cutoffs[scan_log.latest_version() :]:
        inventory.update_scan_log(scan_log, library_scans, cutoff)
    versions = scan_log.read_versions(list(scan_log.versions()))
    return versions.select("version_number", *versions.drop("version_number").columns)


def _read_library_scans(spark: SparkSession, tables: str, prefix: str) -> DataFrame:
    return scans.filter_library_scans(read_table(spark, tables, "slides"), prefix)


def _make_measure_fn(
    files: DataFrame, any_format: bool
) -> Callable[[DataFrame], DataFrame]:
    if any_format:
        return partial(properties.with_any_magnification, catalog=files)
    return with_magnification


def _read_typed_sheet(spark: SparkSession, tables: str) -> DataFrame:
    return inventory.cast_sheet_columns(read_table(spark, tables, "slide_inventory"))


def _read_files(spark: SparkSession, tables: str, mount: str, crawl: bool) -> DataFrame:
    return (
        read_image_share(spark, mount)
        if crawl
        else read_table(spark, tables, "slide_files")
    )
