"""Structural validation and column profiling for landing-zone snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    arrays_zip,
    col,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    length,
    sha2,
    to_json,
    transform,
    trim,
    when,
    zeroifnull,
)

from trialweave.functions.csv_text import record_texts, split_cells
from trialweave.functions.dates import parse_timestamp
from trialweave.functions.paths import file_date
from trialweave.functions.text import is_numeric, null_if_missing
from trialweave.operators.reshape import union_tables
from trialweave.sources.landing import records, with_labels


def check_structure(files: DataFrame) -> DataFrame:
    """Count the structural issues in each file and flag whether it conforms."""
    labels = col("labels")
    max_issue_count = greatest("blank_labels", "repeated_labels", "ragged_records")
    conforms = col("has_file_date") & (col("record_count") > 0) & (max_issue_count == 0)
    count_issues = (
        _count_issues_inline if "file_text" in files.columns else _count_issues_streamed
    )
    return (
        count_issues(with_labels(files))
        .select(
            "file_path",
            array_size(labels).alias("column_count"),
            "record_count",
            array_size(F.filter(labels, lambda label: trim(label) == "")).alias(
                "blank_labels"
            ),
            _count_duplicates(labels).alias("repeated_labels"),
            "ragged_records",
            "repeated_records",
            file_date("file_path").isNotNull().alias("has_file_date"),
        )
        .withColumn("conforms", conforms)
    )


def profile_columns(files: DataFrame) -> DataFrame:
    """Profile cell values by exact header label, classifying each distinct value only once."""
    files = with_labels(files)
    cells = records(files, "labels").select(
        inline(arrays_zip("labels", "cells")).alias("label", "cell")
    )
    value_counts = cells.groupBy(
        "label", null_if_missing("cell").alias("value")
    ).count()
    file_labels = files.select(explode(array_distinct("labels")).alias("label"))
    value, count = col("value"), col("count")

    def count_cells_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, count)))

    return (
        union_tables(value_counts.dropna(subset="label"), file_labels)
        .groupBy("label")
        .agg(
            count_if(count.isNull()).alias("datasets"),
            zeroifnull(F.sum(count)).alias("cells"),
            count_cells_where(value.isNull()).alias("missing_cells"),
            F.count(value).alias("distinct_values"),
            count_cells_where(is_numeric(value)).alias("numeric_cells"),
            count_cells_where(parse_timestamp(value).isNotNull()).alias("date_cells"),
            F.max(length(value)).alias("max_length"),
        )
    )


def _count_issues_inline(files: DataFrame) -> DataFrame:
    """Count total, ragged and duplicate records from ``file_text``, without a shuffle."""
    rows = col("records")
    counts = {
        "record_count": array_size(rows),
        "ragged_records": array_size(F.filter(rows, _is_ragged)),
        # Serialize to JSON: Spark deduplicates strings by hashing, but compares arrays pairwise.
        "repeated_records": _count_duplicates(
            transform(rows, lambda cells: to_json(cells))
        ),
    }
    parsed = files.withColumn(
        "records", transform(record_texts("file_text"), split_cells)
    )
    return parsed.withColumns(
        {name: count.cast("bigint") for name, count in counts.items()}
    )


def _count_issues_streamed(files: DataFrame) -> DataFrame:
    """Count total, ragged and duplicate records (by SHA-256) in files of any size."""
    cells, record_count = col("cells"), F.count("*")
    counts = (
        records(files, "file_path", "labels")
        .groupBy("file_path")
        .agg(
            record_count.alias("record_count"),
            count_if(_is_ragged(cells)).alias("ragged_records"),
            (record_count - count_distinct(sha2(to_json(cells), 256))).alias(
                "repeated_records"
            ),
        )
    )
    return files.join(counts, "file_path", "left").fillna(0)


def _is_ragged(cells: Column) -> Column:
    return array_size(cells) != array_size("labels")


def _count_duplicates(values: Column) -> Column:
    return array_size(values) - array_size(array_distinct(values))
