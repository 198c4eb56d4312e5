"""Read and clean the cumulative files from the central lab and the biorepository.

Each vendor file is a full snapshot of one study. Raw rows carry their source file's ``study_id``,
``file_path`` and ``file_modified``. A study's files are ordered by modification time and then by
path, and the latest is the current file. The date in the file name does not affect the order.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    format_string,
    get,
    greatest,
    raise_error,
    row_number,
    struct,
    when,
)

from trialweave.functions.dates import parse_date, parse_timestamp
from trialweave.functions.specimens import specimen_id
from trialweave.functions.text import clean_id, null_if_missing, strip_literal
from trialweave.operators.columns import require_columns, add_provenance_columns
from trialweave.operators.joins import join_files
from trialweave.operators.ranking import latest_per_key
from trialweave.sources.csv_files import read_headers, read_records
from trialweave.sources.filesystem import crawl
from trialweave.sources.tables import read_table

FILE_KEYS = ("study_id", "file_path", "file_modified")
FILE_ORDER = ("file_modified", "file_path")

_SELECTED_FILE_SCHEMA = """study_id string, file_path string, file_modified timestamp_ntz, size_bytes bigint,
    positions array<int>"""


def _clean_visit_label(cell: str) -> Column:
    return strip_literal(null_if_missing(cell), "*")


@dataclass(frozen=True)
class VendorLayout:
    """The columns of a vendor file, each mapped to its cleaning function."""

    columns: Mapping[str, Callable[[str], Column]]

    @cached_property
    def cleaned(self) -> dict[str, Column]:
        """The cleaning expression for each column, evaluated against the raw row."""
        exprs = {name: clean_fn(name) for name, clean_fn in self.columns.items()}
        # Repeat each date expression so that subexpression elimination gives it its own method.
        # Inlined, the generated code is too large to JIT-compile and cleaning takes twice as long.
        return exprs | {
            name: greatest(exprs[name], exprs[name]) for name in self.date_columns
        }

    @property
    def date_columns(self) -> list[str]:
        """The names of the columns that are parsed as dates or timestamps."""
        parsers = (parse_date, parse_timestamp)
        return [name for name, clean_fn in self.columns.items() if clean_fn in parsers]

    def clean(self, df: DataFrame) -> DataFrame:
        """Replace raw values with cleaned ones. Raise if a required column is missing."""
        require_columns(df.columns, self.columns)
        return df.withColumns(self.cleaned)


LAB_LAYOUT = VendorLayout(
    {
        "patient_id": clean_id,
        "screening_number": clean_id,
        "accession_number": clean_id,
        "container_number": clean_id,
        "container_barcode": clean_id,
        "visit_code": _clean_visit_label,
        "visit_description": _clean_visit_label,
        "visit_time": parse_timestamp,
        "collection_date": parse_date,
        "collection_time": null_if_missing,
        "receipt_date": parse_date,
        "specimen_class": null_if_missing,
        "specimen_class_description": null_if_missing,
        "specimen_status": null_if_missing,
        "shipped_to": null_if_missing,
        "shipped_time": parse_timestamp,
    }
)

SAMPLE_LAYOUT = VendorLayout(
    {
        "visit_name": null_if_missing,
        "enrollment_number": clean_id,
        "screening_number": clean_id,
        "sample_id": null_if_missing,
        "barcode": null_if_missing,
        "parent_barcode": null_if_missing,
        "sample_type": null_if_missing,
        "sample_status": null_if_missing,
        "received_by": null_if_missing,
        "received_date": parse_date,
        "storage_location": null_if_missing,
    }
)


def build_raw_specimen_id() -> Column:
    """Build the specimen ID expression for a raw (uncleaned) lab row."""
    return specimen_id(
        *map(LAB_LAYOUT.cleaned.get, ("accession_number", "container_number"))
    )


def clean_containers(lab_df: DataFrame) -> DataFrame:
    """Clean raw lab rows and add each container's ``specimen_id``."""
    specimen_id_col = specimen_id("accession_number", "container_number")
    return LAB_LAYOUT.clean(lab_df).withColumn("specimen_id", specimen_id_col)


def read_current_containers(
    spark: SparkSession, tables_dir: str, study_ids: Sequence[str] | None = None
) -> DataFrame:
    """Read and clean the rows of each study's current lab file."""
    return clean_containers(
        get_current_rows(read_table(spark, tables_dir, "lab_containers", study_ids))
    )


def read_current_samples(
    spark: SparkSession, tables_dir: str, study_ids: Sequence[str] | None = None
) -> DataFrame:
    """Read and clean the rows of each study's current sample list."""
    return SAMPLE_LAYOUT.clean(
        get_current_rows(read_table(spark, tables_dir, "repo_samples", study_ids))
    )


def get_distinct_files(df: DataFrame) -> DataFrame:
    """Return one row per source file."""
    return df.select(*FILE_KEYS).distinct()


def get_current_files(files_df: DataFrame) -> DataFrame:
    """Return the latest file for each study."""
    return latest_per_key(files_df, ["study_id"], FILE_ORDER)


def get_earliest_files(files_df: DataFrame) -> DataFrame:
    """Return the earliest file for each study."""
    earliest_df = files_df.groupBy("study_id").agg(
        F.min(struct(*FILE_ORDER)).alias("first")
    )
    return earliest_df.select("study_id", "first.file_path", "first.file_modified")


def rank_files_by_recency(files_df: DataFrame) -> DataFrame:
    """Add each file's ``recency`` rank within its study, where 1 is the current file."""
    recency_window = Window.partitionBy("study_id").orderBy(*map(desc, FILE_ORDER))
    return files_df.withColumn("recency", row_number().over(recency_window))


def get_recent_files(files_df: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` files for each study, with their ``recency`` rank."""
    return rank_files_by_recency(files_df).filter(col("recency") <= count)


def get_current_rows(df: DataFrame) -> DataFrame:
    """Return the rows of each study's current file, adding ``file_name`` and ``file_date``."""
    return filter_rows_by_files(
        df, add_provenance_columns(get_current_files(get_distinct_files(df)))
    )


def filter_rows_by_files(df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Keep the rows whose source file is in ``files_df``, adding any extra columns it has."""
    return join_files(df, files_df, FILE_KEYS)


def find_latest_files(spark: SparkSession, folders: Iterable[str]) -> dict[str, Row]:
    """Map each folder to its latest CSV file's metadata, including ``location`` and ``labels``.

    Folders without a CSV file are omitted. Files are selected from the directory listing, and only
    the headers of the selected files are read.
    """
    folders = list(folders)
    listing_df = crawl(spark, folders, max_depth=1, missing_ok=True)
    csv_files_df = listing_df.filter(col("file_path").endswith(".csv"))
    latest_df = latest_per_key(csv_files_df, ["root"], ["modified_at", "file_path"])
    files_by_root = {
        file.root: file
        for file in read_headers(latest_df, "location", "labels").collect()
    }
    return {
        folder: files_by_root[root]
        for folder in folders
        if (root := folder.rstrip("/")) in files_by_root
    }


def read_files(
    spark: SparkSession,
    files_by_study: Mapping[str, Row],
    layout: VendorLayout,
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read one file per study ID, returning the same columns as :func:`get_current_rows`.

    The files come from :func:`find_latest_files`. ``column_mapping`` maps the vendor's header
    labels to layout columns in a single pass, so renames do not chain. Large files are split across
    tasks. Raises if a file is unreadable or is missing a required column.
    """

    def get_column_positions(file: Row) -> list[int]:
        if file.read_error:
            raise OSError(f"Cannot read {file.location}: {file.read_error}")
        column_names = [
            (column_mapping or {}).get(label, label) for label in file.labels
        ]
        require_columns(column_names, layout.columns, source=file.location)
        return [column_names.index(name) for name in layout.columns]

    file_metadata = {
        "study_id": list(files_by_study),
        "file_path": [file.location for file in files_by_study.values()],
        "file_modified": [file.modified_at for file in files_by_study.values()],
        "size_bytes": [file.size_bytes for file in files_by_study.values()],
        "positions": [get_column_positions(file) for file in files_by_study.values()],
    }
    files_df = add_provenance_columns(
        spark.createDataFrame(pa.table(file_metadata), _SELECTED_FILE_SCHEMA)
    )
    error = col("read_error")
    raise_read_error = raise_error(
        format_string("Cannot read %s: %s", "file_path", error)
    )
    is_valid_record = (
        when(error.isNull(), True)
        .when(error == "not_utf8", False)
        .otherwise(raise_read_error)
    )
    data_columns = [
        get("cells", col("positions")[i]).alias(name)
        for i, name in enumerate(layout.columns)
    ]
    return (
        read_records(files_df, "file_path", "record")
        .filter(is_valid_record)
        .withColumn("cells", col("record.cells"))
        .select(*data_columns, *FILE_KEYS, "file_name", "file_date")
    )


def read_latest_files(
    spark: SparkSession,
    folders_by_study: Mapping[str, str],
    layout: VendorLayout,
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the latest CSV file in each study's folder. Raise if a folder has no CSV file."""
    latest_files = find_latest_files(spark, folders_by_study.values())
    if folders_without_csv := set(folders_by_study.values()) - set(latest_files):
        raise FileNotFoundError(
            f"There is no CSV file in {', '.join(sorted(folders_without_csv))}"
        )
    files_by_study = {
        study_id: latest_files[folder] for study_id, folder in folders_by_study.items()
    }
    return read_files(spark, files_by_study, layout, column_mapping)
