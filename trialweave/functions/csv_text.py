"""Expressions for parsing CSV text stored in a column.

Spark's CSV reader requires a single schema for all input. In a landing zone every file has its own
header, so these expressions return rows and cells as arrays instead.

Lines end in LF or CRLF; any other carriage return is treated as data. A cell that starts with a
quote may contain commas, line breaks and doubled quotes. A leading byte-order mark and empty lines
are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    flatten,
    get,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

from trialweave.functions.base import ColumnOrName, as_column, built_once
from trialweave.functions.text import null_if_missing

# Matches a quoted cell up to, but excluding, its closing quote. All quantifiers are possessive, so
# long cells cannot cause a stack overflow.
QUOTED_PREFIX_PATTERN = r'"(?:[^"]++|"")*+'


def row_pattern(closing: str = '"') -> str:
    """Build a regex that matches a non-empty row and works in both Spark and ``re``."""
    quoted_cell = QUOTED_PREFIX_PATTERN + closing
    return rf'(?!\r?\n)(?=[\s\S])(?:{quoted_cell})?+(?:[^"\r\n]++|(?<=,){quoted_cell}|"|\r(?!\n))*+'


_CELL_PATTERN = f'(?:{QUOTED_PREFIX_PATTERN}")?+[^,]*+'
_ROW_PATTERN = rf"(?!\A\uFEFF){row_pattern()}"


@built_once
def split_cells(row: ColumnOrName) -> Column:
    """Split a CSV row into an array of unquoted cells."""
    row = as_column(row)
    cells = regexp_extract_all(concat(row, lit(",")), lit(f"({_CELL_PATTERN}),"), 1)
    return when(row.contains('"'), transform(cells, _unquote)).otherwise(
        split(row, ",")
    )


def _unquote(cell: Column) -> Column:
    is_quoted = cell.startswith('"') & cell.endswith('"')
    inner = substr(cell, lit(2), length(cell) - 2)
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(cell)


@built_once
def header_labels(text: ColumnOrName) -> Column:
    """Return the cells of the header row, or an empty array for null or empty text."""
    header = regexp_extract(as_column(text), _ROW_PATTERN, 0)
    return flatten(
        transform(F.filter(array(header), lambda row: row != ""), split_cells)
    )


@built_once
def record_texts(text: ColumnOrName) -> Column:
    """Return the unparsed rows after the header, or an empty array for null or empty text."""
    text = coalesce(as_column(text), lit(""))
    return F.slice(
        regexp_extract_all(text, lit(_ROW_PATTERN), 0), 2, octet_length(text)
    )


@built_once
def cell_at(cells: ColumnOrName, position: Column | int) -> Column:
    """Return the cell at a 1-based position; null if it is missing or the position is 0 or null."""
    return null_if_missing(get(as_column(cells), lit(position - 1).cast("int")))
