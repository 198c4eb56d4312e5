"""Union, rollup and unpivot operators."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count_if,
    grouping_id,
    lit,
    when,
)
from pyspark.sql.types import StringType

from trialweave.functions.base import as_column, quoted
from trialweave.functions.text import null_if_missing
from trialweave.operators.columns import require_columns


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null.

    A column that is a string in any table is cast to string in all of them. Spark would otherwise
    cast the strings to the other type and fail on the first blank value.
    """
    string_cols_by_table = [
        {field.name for field in table.schema if isinstance(field.dataType, StringType)}
        for table in tables
    ]
    all_string_cols = set().union(*string_cols_by_table)
    aligned = []
    for table, string_cols in zip(tables, string_cols_by_table):
        casts = {
            name: as_column(name).cast("string")
            for name in table.columns
            if name in all_string_cols - string_cols
        }
        aligned.append(table.withColumns(casts) if casts else table)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), aligned)


def add_subtotals(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add subtotals for every prefix of ``keys``, with the number of rolled-up keys in ``summed_over``.

    Unlike a plain rollup, this returns a grand total even for an empty input.
    """
    measures = [name for name in counts.columns if name not in keys]
    zero_row = counts.sparkSession.range(1, numPartitions=1).select(
        lit(True).alias("_filler"), *[lit(0).alias(name) for name in measures]
    )
    return (
        union_tables(counts, zero_row)
        .rollup(*keys)
        .agg(
            *[F.sum(name).alias(name) for name in measures],
            bit_count(grouping_id()).alias("summed_over"),
            count_if(col("_filler").isNull()).alias("_rows"),
        )
        .filter((col("_rows") > 0) | (col("summed_over") == len(keys)))
        .drop("_rows")
    )


def unpivot_non_null(
    df: DataFrame,
    id_cols: Sequence[str],
    measures: Sequence[str],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot to one row per input row and non-missing measure, with the value cast to string.

    A row with no values is kept once, with null ``name_col`` and ``value_col``. Each row is
    unpivoted independently, so there is no shuffle and rows with the same IDs never mix values.
    """
    require_columns(df.columns, [*id_cols, *measures])
    cleaned_measures = {
        measure: null_if_missing(as_column(measure).cast("string"))
        for measure in measures
    }
    placeholder = when(coalesce(*map(quoted, measures)).isNull(), "")
    is_measure = col(name_col) != "_nothing"
    return (
        df.withColumns(cleaned_measures)
        .withColumn("_nothing", placeholder)
        .unpivot(
            [*map(quoted, id_cols)],
            [*map(quoted, measures), "_nothing"],
            name_col,
            value_col,
        )
        .dropna(subset=value_col)
        .withColumns(
            {column: when(is_measure, col(column)) for column in (name_col, value_col)}
        )
    )
