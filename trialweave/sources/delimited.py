"""Read CSV files with Spark's built-in reader, configured for the vendor CSV dialect."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    DateType,
    StringType,
    StructType,
    TimestampNTZType,
)

from trialweave.functions.base import as_column
from trialweave.functions.dates import parse_date, parse_timestamp
from trialweave.functions.text import null_if_missing

# UTF-8 with a header row. Quotes inside quoted cells are escaped by doubling.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(
    spark: SparkSession,
    location: str,
    schema: StructType,
    *,
    multiline: bool | None = None,
) -> DataFrame:
    """Read CSV files whose header matches ``schema``. Missing and unparseable cells become null.

    A header mismatch is an error. Spark can split a file across tasks only if no cell contains a
    line break, so the files are scanned first and only those with embedded line breaks are read in
    multiline mode. Pass ``multiline`` to skip that scan if you know the setting for all files.
    """
    raw_df = _read_string_columns(
        spark, location, schema.names, ",", multiline, check_header=True
    )
    return raw_df.select(
        *[
            _cast_column(field.name, field.dataType).alias(field.name)
            for field in schema
        ]
    )


def find_unsplittable_files(
    spark: SparkSession, location: str, delimiter: str = ","
) -> DataFrame:
    """Return the ``file_path`` of each CSV file with a line that is not exactly one well-formed row.

    A quoted line break leaves an unclosed quote on the preceding line, so each line can be checked
    independently and all splits of a file are scanned in parallel.
    """
    lines_df = spark.read.text(location, lineSep="\n")
    is_single_row = col("value").rlike(_build_single_row_pattern(delimiter))
    return lines_df.filter(~is_single_row).select("_metadata.file_path").distinct()


def read_string_table(
    spark: SparkSession, location: str, delimiter: str = ","
) -> DataFrame:
    """Read a spreadsheet export with a header row as string columns, with blank cells as ``''``.

    As in :func:`read_csv`, a large file is split across tasks unless a cell contains a line break.
    With a multi-character delimiter, files are never split.
    """
    header = (
        spark.read.options(**CSV_DIALECT)
        .csv(location, sep=delimiter, multiLine=True)
        .columns
    )
    multiline = None if len(delimiter) == 1 else True
    return _read_string_columns(
        spark, location, header, delimiter, multiline, check_header=False
    ).fillna("")


def _read_string_columns(
    spark: SparkSession,
    location: str,
    column_names: Sequence[str],
    delimiter: str,
    multiline: bool | None,
    check_header: bool,
) -> DataFrame:
    def scan(use_multiline: bool) -> DataFrame:
        reader = spark.read.options(
            **CSV_DIALECT, sep=delimiter, enforceSchema=not check_header
        )
        return reader.csv(
            location, schema=_build_string_schema(column_names), multiLine=use_multiline
        )

    # Safe to collect: these paths are a subset of the file listing Spark already holds on the driver.
    if multiline is None and (
        unsplittable_files := find_unsplittable_files(
            spark, location, delimiter
        ).collect()
    ):
        paths = [path for (path,) in unsplittable_files]

        def is_unsplittable(df: DataFrame) -> Column:
            return df.metadataColumn("_metadata")["file_path"].isin(paths)

        single_line_df = scan(False)
        multiline_df = scan(True)
        return single_line_df.filter(~is_unsplittable(single_line_df)).union(
            multiline_df.filter(is_unsplittable(multiline_df))
        )
    return scan(bool(multiline))


def _build_single_row_pattern(delimiter: str) -> str:
    """Build a regex for a line that parses as the same complete row with or without multiline mode."""
    escaped_delimiter = rf"\x{{{ord(delimiter):x}}}"
    cell_pattern = rf'(?:"(?:[^"\r]++|"")*+"|[^"{escaped_delimiter}\r]*+)'
    return rf"\A(?:\r?|(?![\x00- ]*+\z){cell_pattern}(?:{escaped_delimiter}{cell_pattern})*+\r?)\z"


def _build_string_schema(column_names: Sequence[str]) -> StructType:
    schema = StructType()
    for name in column_names:
        schema.add(name, StringType())
    return schema


def _cast_column(name: str, data_type: DataType) -> Column:
    if isinstance(data_type, DateType):
        return parse_date(name)
    if isinstance(data_type, TimestampNTZType):
        return parse_timestamp(name)
    return null_if_missing(as_column(name)).try_cast(data_type)
