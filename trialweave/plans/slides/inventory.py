"""The slide inventory: one row per glass slide, persisted across runs."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    desc_nulls_last,
    inline,
    input_file_name,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from trialweave.functions.dates import (
    format_timestamp,
    is_serial_date,
    repair_serial_date,
)
from trialweave.functions.paths import relative_path
from trialweave.functions.text import whole_number
from trialweave.operators.columns import keep_columns
from trialweave.operators.joins import join_lookup, join_files
from trialweave.operators.ordering import (
    row_number_in_group,
    add_row_numbers,
    add_running_aggregates,
)
from trialweave.operators.ranking import latest_per_key
from trialweave.operators.reshape import union_tables
from trialweave.plans.slides import share
from trialweave.plans.slides.scans import enrich_scans, get_last_registered_scans
from trialweave.sinks.retention import Retention
from trialweave.sinks.versioned import VersionedTable
from trialweave.sources.delimited import read_string_table
from trialweave.sources.slide_images import with_magnification
from trialweave.workspace import materialize

logger = logging.getLogger(__name__)

# Columns copied from the slide database, followed by the derived columns.
SCAN_COLUMNS = (
    "file_path",
    "barcode",
    "slide_type",
    "block_id",
    "request_id",
    "dose_group",
    "animal",
    "species",
    "treatment",
    "dosage",
    "tissue_type_name",
    "pathologist",
    "scan_date",
)
ADDED_COLUMNS = (
    "study_label",
    "file_extension",
    "viewer_url",
    "size_bytes",
    "max_magnification",
)
INVENTORY_COLUMNS = (*SCAN_COLUMNS, *ADDED_COLUMNS)

SCAN_LOG_SCHEMA = "barcode string, slide_id bigint, scan_date timestamp_ntz, file_path string, change_kind string"


def read_sheet_export(
    spark: SparkSession, location: str, delimiter: str = ","
) -> DataFrame:
    """Read a delimited export of the inventory sheet, generating ``sheet_row`` if it is absent."""
    sheet = read_string_table(spark, location, delimiter)
    if "sheet_row" in sheet.columns:
        return sheet.withColumn("sheet_row", whole_number("sheet_row"))
    sort_keys = {"_file": input_file_name(), "_line": monotonically_increasing_id()}
    return add_row_numbers(
        sheet.withColumns(sort_keys), list(sort_keys), "sheet_row", 1
    ).drop(*sort_keys)


def cast_sheet_columns(sheet: DataFrame) -> DataFrame:
    """Parse ``scan_date`` and ``size_bytes``, recording the source date format in ``date_form``."""
    scan_date = repair_serial_date("scan_date")
    date_form = (
        when(col("scan_date") == "", "blank")
        .when(is_serial_date("scan_date"), "serial")
        .when(scan_date.isNotNull(), "text")
        .otherwise("unreadable")
    )
    return keep_columns(sheet, ["sheet_row", *INVENTORY_COLUMNS]).withColumns(
        {
            "scan_date": scan_date,
            "size_bytes": whole_number("size_bytes"),
            "date_form": date_form,
        }
    )


def add_sheet_row_numbers(typed_sheet: DataFrame) -> DataFrame:
    """Add global and per-barcode row numbers, ordered by barcode and then newest scan first."""
    return add_running_aggregates(
        typed_sheet.select("sheet_row", "barcode", "scan_date"),
        ["barcode"],
        [desc_nulls_last("scan_date"), "sheet_row"],
        table_index="row_index",
        barcode_rank=row_number_in_group(),
    )


def exclude_stored_scans(scans: DataFrame, stored: DataFrame) -> DataFrame:
    """Drop scans that are already stored, using a null-safe anti join on barcode and scan date."""
    join_keys = ["barcode", "scan_date"]
    return join_lookup(
        scans,
        stored.select(*join_keys).distinct(),
        join_keys,
        "left_anti",
        match_nulls=True,
    )


def find_new_scans(
    scans: DataFrame, stored: DataFrame, files: DataFrame, mount: str
) -> DataFrame:
    """Return the latest scans not yet stored, flagged with ``known_barcode`` and ``has_image``."""
    latest = get_last_registered_scans(
        scans.select("barcode", "slide_id", "scan_date", "file_path")
    )
    known_barcodes = stored.groupBy("barcode").agg(lit(True).alias("known_barcode"))
    image_paths = share.images_by_scan_path(files, mount).select(
        "file_path", lit(True).alias("has_image")
    )
    new_scans = exclude_stored_scans(
        latest.join(known_barcodes, "barcode", "left"), stored
    )
    return (
        join_lookup(new_scans, image_paths, ["file_path"])
        .drop("file_path")
        .fillna(False)
    )


def measure_images(
    scans: DataFrame,
    files: DataFrame,
    mount: str,
    measure: Callable[[DataFrame], DataFrame] = with_magnification,
) -> DataFrame:
    """Return the size and magnification of each scan's image, keyed by the scan's ``file_path``.

    Files are filtered to these paths first, so no other image headers are fetched or decoded.
    """
    absolute_path = concat(lit(mount.rstrip("/") + "/"), "file_path")
    scan_paths = scans.select(absolute_path.alias("file_path")).dropna().distinct()
    images = join_files(share.images(files), scan_paths, ["file_path"])
    return measure(images).withColumn("file_path", relative_path("file_path", mount))


def audit_sheet(
    sheet: DataFrame, scans: DataFrame, files: DataFrame, mount: str
) -> DataFrame:
    """Return one row per raw sheet cell that differs from the slide's latest enriched scan.

    A row whose barcode has no scan is reported once, under ``barcode``. Empty strings and nulls
    compare as equal.
    """
    scans = materialize(
        scans.select([name for name in INVENTORY_COLUMNS if name in scans.columns])
    )
    compared_columns = [name for name in INVENTORY_COLUMNS if name != "barcode"]
    string_exprs = {name: col(name).cast("string") for name in compared_columns}
    string_exprs["scan_date"] = format_timestamp("scan_date")
    source_rows = join_lookup(
        scans, measure_images(scans, files, mount), ["file_path"]
    ).select(
        "barcode",
        struct(*[expr.alias(name) for name, expr in string_exprs.items()]).alias(
            "source"
        ),
    )
    normalized = {
        "scan_date": format_timestamp(repair_serial_date("scan_date")),
        "size_bytes": whole_number("size_bytes").cast("string"),
    }

    def build_finding(name: str, source: Column) -> Column:
        id_fields = lit(name).alias("column_name"), col("barcode")
        return struct(
            *id_fields, col(name).alias("stored_value"), source.alias("source_value")
        )

    def compare_column(name: str) -> Column:
        source = col("source")[name]
        actual, expected = (
            coalesce(v, lit("")) for v in (normalized.get(name, name), source)
        )
        return when(actual != expected, build_finding(name, source))

    missing_scan = array(build_finding("barcode", lit(None).cast("string")))
    mismatches = array_compact(array(*map(compare_column, compared_columns)))
    findings = when(col("source").isNull(), missing_scan).otherwise(mismatches)
    return join_lookup(sheet, source_rows, ["barcode"]).select(
        "sheet_row", inline(findings)
    )


class SlideInventory:
    """Versioned inventory. Each refresh writes a new version, so failures never affect readers."""

    def __init__(
        self, spark: SparkSession, location: str, retention: Retention | None = None
    ):
        self._location = location
        self._slides = VersionedTable(spark, f"{location}/slides", retention=retention)
        self._intake = VersionedTable(spark, f"{location}/intake", retention=retention)

    def exists(self) -> bool:
        """Return whether a committed version exists."""
        return self._slides.latest_version() > 0

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        return self._slides.read()

    def import_sheet(self, sheet: DataFrame) -> None:
        """Cast the manually maintained sheet and write it as the first version."""
        if self.exists():
            raise FileExistsError(f"There is already an inventory in {self._location}")
        self._slides.write(cast_sheet_columns(sheet))

    def refresh(
        self,
        scans: DataFrame,
        files: DataFrame,
        mount: str,
        viewer_base: str,
        measure: Callable[[DataFrame], DataFrame] = with_magnification,
    ) -> None:
        """Upsert the latest scans that are new and have an image, keeping the newest row per slide.

        Only those images are passed to ``measure``. Slides deleted from the database are retained.
        Ties on scan date prefer stored rows over new ones, and earlier sheet rows over later ones.
        """
        stored = self.read()
        new_scans = exclude_stored_scans(
            get_last_registered_scans(scans.select("slide_id", *SCAN_COLUMNS)), stored
        )
        new_scans = materialize(enrich_scans(new_scans, viewer_base))
        images = measure_images(new_scans, files, mount, measure)
        measured_scans = join_lookup(new_scans, images, ["file_path"], "inner")
        version = self._slides.latest_version() + 1
        self._intake.write(
            measured_scans.select(*INVENTORY_COLUMNS, "outcome"), version
        )
        if not self.unreadable_images().isEmpty():
            logger.warning(
                "Some new images are unreadable. See %s/intake", self._location
            )

        precedence = -col("sheet_row") if "sheet_row" in stored.columns else lit(0)
        candidates = union_tables(
            stored.select(*INVENTORY_COLUMNS, precedence.alias("precedence")),
            self._intake.read().select(*INVENTORY_COLUMNS),
        )
        latest = latest_per_key(candidates, ["barcode"], ["scan_date", "precedence"])
        self._slides.write(latest.drop("precedence"), version)

    def unreadable_images(self) -> DataFrame:
        """Return the scans ingested by the last refresh whose image headers were unreadable."""
        return self._intake.read().filter(col("outcome") == "unreadable")


def update_scan_log(log: VersionedTable, scans: DataFrame, cutoff: date) -> None:
    """Upsert scans dated before ``cutoff`` into a new log version, recording each ``change_kind``.

    A slide's last registered scan is inserted if the slide is new, and replaces the stored scan
    only if its scan date is later. Rows are never deleted.
    """
    scan_columns = ["slide_id", "scan_date", "file_path"]
    eligible_scans = scans.filter(col("scan_date") < lit(cutoff).cast("timestamp_ntz"))
    updates = get_last_registered_scans(eligible_scans.select("barcode", *scan_columns))
    if not log.latest_version():
        log.write(updates.withColumn("change_kind", lit("added")))
        return
    stored, incoming = col("stored"), col("offer")
    change_kind = (
        when(stored.isNull(), "added")
        .when(incoming["scan_date"] > stored["scan_date"], "replaced")
        .otherwise("kept")
    )
    log.write(
        log.read()
        .select("barcode", struct(*scan_columns).alias("stored"))
        .join(
            updates.select("barcode", struct(*scan_columns).alias("offer")),
            "barcode",
            "full",
        )
        .withColumn("scan", when(change_kind == "kept", stored).otherwise(incoming))
        .select("barcode", "scan.*", change_kind.alias("change_kind"))
    )
