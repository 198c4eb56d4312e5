"""Catalog the files on the image share and reconcile them with the scans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    sequence,
    sha2,
    split,
    struct,
    transform,
    unhex,
    when,
    zeroifnull,
)

from trialweave.functions import paths
from trialweave.functions.dates import format_timestamp
from trialweave.functions.slides import is_image, study_label
from trialweave.operators.joins import join_lookup
from trialweave.operators.ranking import latest_per_key
from trialweave.sources.slide_images import with_header_bytes


def images(files: DataFrame) -> DataFrame:
    """Return the files that are whole-slide images."""
    return files.filter(is_image("file_path"))


def images_by_scan_path(files: DataFrame, mount: str) -> DataFrame:
    """Return the images under the mount, with ``file_path`` made relative to match scan paths."""
    relative_images = images(files).withColumn(
        "file_path", paths.relative_path("file_path", mount)
    )
    return relative_images.dropna(subset="file_path")


def catalog(files: DataFrame, mount: str) -> DataFrame:
    """List every file with its path components, size and formatted modification time."""
    return files.select(
        "file_path",
        paths.relative_path("file_path", mount).alias("relative_path"),
        paths.file_name("file_path").alias("file_name"),
        paths.file_extension("file_path").alias("extension"),
        paths.file_stem("file_path").alias("stem"),
        "size_bytes",
        format_timestamp("modified_at").alias("modified_text"),
        is_image("file_path").alias("is_image"),
    )


def compute_folder_sizes(files: DataFrame, mount: str) -> DataFrame:
    """Compute recursive file counts and sizes for each folder; the root folder is ``''``.

    Files are pre-aggregated by parent folder, and only those totals are rolled up to ancestors.
    """
    folder_totals = (
        files.withColumn(
            "segments", paths.folder_segments(paths.relative_path("file_path", mount))
        )
        .groupBy("segments")
        .agg(
            count("*").alias("files"),
            count_if(is_image("file_path")).alias("images"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("modified_at").alias("last_modified"),
        )
    )
    path_prefixes = transform(
        sequence(lit(0), array_size("segments")),
        lambda depth: array_join(F.slice("segments", 1, depth), "/"),
    )
    depth = when(col("folder") == "", 0).otherwise(array_size(split("folder", "/")))
    return (
        folder_totals.withColumn("folder", explode(array_distinct(path_prefixes)))
        .groupBy("folder")
        .agg(
            depth.alias("folder_depth"),
            *[F.sum(name).alias(name) for name in ("files", "images", "total_bytes")],
            F.max("last_modified").alias("last_modified"),
        )
    )


def find_duplicate_images(files: DataFrame) -> DataFrame:
    """Find images with the same size and header hash (SHA-256) as an earlier image."""
    content_keys = ["size_bytes", "digest"]
    candidates = (
        with_header_bytes(images(files).filter(col("size_bytes") > 0))
        .filter(length("head_bytes") > 0)
        .withColumn("digest", unhex(sha2("head_bytes", 256)))
    )
    groups = candidates.groupBy(*content_keys).agg(
        F.min(struct("modified_at", "file_path"))["file_path"].alias("original_path"),
        count("*").alias("group_files"),
    )
    return (
        join_lookup(
            candidates, groups.filter(col("group_files") > 1), content_keys, "inner"
        )
        .filter(col("file_path") != col("original_path"))
        .select("file_path", "original_path", "size_bytes", "group_files")
    )


def audit_files(slides: DataFrame, files: DataFrame, mount: str) -> DataFrame:
    """Find paths that have scans but no usable image, or an image but no scan."""
    registered_paths = (
        slides.dropna(subset="file_path")
        .groupBy(col("file_path").alias("relative_path"))
        .agg(count("*").alias("scans"), F.max("slide_id").alias("last_slide_id"))
    )
    stored_files = catalog(files, mount).dropna(subset="relative_path")
    size = col("size_bytes")
    finding = (
        when(col("scans").isNull(), when(col("is_image"), "unregistered"))
        .when(size.isNull(), "file_absent")
        .when(~col("is_image"), "not_an_image")
        .when(size == 0, "empty_file")
    )
    scan_count = zeroifnull("scans").alias("scans")
    return (
        registered_paths.join(stored_files, "relative_path", "full")
        .select(
            "relative_path", finding.alias("finding"), scan_count, "last_slide_id", size
        )
        .dropna(subset="finding")
    )


def summarize_storage(slides: DataFrame, files: DataFrame, mount: str) -> DataFrame:
    """Aggregate image storage by study and extension, with a null extension for study subtotals.

    Each image is attributed to the last scan registered for its path, and is superseded if a scan
    registered later has the same barcode.
    """
    scans = slides.select("file_path", "slide_id", "barcode", "request_id")
    scan_images = latest_per_key(scans, ["file_path"], ["slide_id"]).join(
        images_by_scan_path(files, mount), "file_path"
    )
    last_ids = scans.groupBy("barcode").agg(F.max("slide_id").alias("last_id"))
    is_superseded = col("last_id") > col("slide_id")
    size = col("size_bytes")
    group_columns = {
        "study_label": study_label("request_id"),
        "extension": paths.file_extension("file_path"),
    }
    return (
        join_lookup(scan_images, last_ids, ["barcode"])
        .withColumns(group_columns)
        .groupingSets([["study_label", "extension"], ["study_label"]], *group_columns)
        .agg(
            count("*").alias("files"),
            F.sum(size).alias("total_bytes"),
            count_if(is_superseded).alias("superseded_files"),
            F.sum(when(is_superseded, size).otherwise(0)).alias("superseded_bytes"),
        )
    )
