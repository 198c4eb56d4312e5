"""Column expressions and naming helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    transform,
    when,
)

from trialweave.functions.base import ColumnOrName, as_column
from trialweave.functions.text import ascii_lower


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(as_column(text), lit(""))


def to_valid_utf8(text: ColumnOrName) -> Column:
    """Apply :func:`null_to_empty` and replace invalid UTF-8, which Spark allows, with U+FFFD."""
    return make_valid_utf8(null_to_empty(text))


def fold_case(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, using Spark's faster ``lower`` for ASCII-only text."""
    text = as_column(text)
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(ascii_lower(text))


def words(text: ColumnOrName) -> Column:
    """Split text into words on ASCII whitespace. Returns an empty array for null input."""
    return regexp_extract_all(null_to_empty(text), lit(r"\S+"), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression inside a higher-order function's lambda for every element, even
    if it was first projected as a separate column.
    """
    return transform(array(value), lambda x: body(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Generate a temporary column name that no column of ``df`` equals or ends with."""
    name = f"_{name}"
    while any(column.lower().endswith(name) for column in df.columns):
        name = f"_{name}"
    return name
