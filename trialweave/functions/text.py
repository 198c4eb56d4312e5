"""Expressions for cleaning string values in vendor data."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    concat,
    get,
    length,
    lit,
    regexp_replace,
    replace,
    split,
    substring_index,
    translate,
    when,
)

from trialweave.functions.base import ColumnOrName, as_column, built_once

# Placeholders that vendors use for missing values.
MISSING_MARKERS = ("", "NA", "N/A", "NULL", "NaN")

# Table qualifiers that rule files prepend to standard column names.
QUALIFIERS = ("Samples.", "Specimens.", "Sample.", "Specimen.", "Assays.", "Study.")


@built_once
def _missing_markers() -> Column:
    return lit(list(MISSING_MARKERS))


def is_present(cell: ColumnOrName) -> Column:
    """Check that a cell is not a missing-value marker. Returns null for null input."""
    # Avoid isin: for wide rows, its generated code exceeds the JVM's compilation size limit.
    return ~array_contains(_missing_markers(), as_column(cell))


@built_once
def null_if_missing(cell: ColumnOrName) -> Column:
    """Replace missing-value markers with null."""
    cell = as_column(cell)
    return when(is_present(cell), cell)


@built_once
def normalize_id(text: ColumnOrName) -> Column:
    """Strip spreadsheet float formatting: ``1001.00`` becomes ``1001``; ``10.05`` is unchanged."""
    text = as_column(text)
    has_zero_fraction = text.contains(".0") & text.rlike(r"^-?[0-9]+\.0+\z")
    return when(has_zero_fraction, substring_index(text, ".", 1)).otherwise(text)


@built_once
def clean_id(cell: ColumnOrName) -> Column:
    """Strip float formatting from a vendor ID, returning null if the ID is missing."""
    cell = as_column(cell)
    return when(is_present(cell), normalize_id(cell))


def strip_literal(text: ColumnOrName, literal: str) -> Column:
    """Remove every occurrence of ``literal``."""
    return replace(as_column(text), lit(literal))


def zero_pad(text: ColumnOrName) -> Column:
    """Left-pad single-character strings with ``0``, leaving other values unchanged."""
    text = as_column(text)
    return when(length(text) == 1, concat(lit("0"), text)).otherwise(text)


def split_in_two(text: ColumnOrName, delimiter: str) -> tuple[Column, Column]:
    """Split on the first ``delimiter``. The second part is null if the delimiter is absent."""
    parts = split(as_column(text), re.escape(delimiter), 2)
    return get(parts, 0), get(parts, 1)


@built_once
def whole_number(text: ColumnOrName) -> Column:
    """Parse a string of 1 to 18 digits as a bigint, returning null for any other input."""
    text = as_column(text)
    return when(text.rlike(r"^[0-9]{1,18}\z"), text.try_cast("bigint"))


@built_once
def decimal_number(text: ColumnOrName) -> Column:
    """Parse digits with an optional fraction as a double, returning null for any other input."""
    text = as_column(text)
    return when(text.rlike(r"^[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))


def is_numeric(text: ColumnOrName) -> Column:
    """Check whether the text is digits with an optional minus sign and decimal fraction."""
    return as_column(text).rlike(r"^-?[0-9]+(\.[0-9]+)?\z")


def ascii_upper(text: ColumnOrName) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return translate(as_column(text), string.ascii_lowercase, string.ascii_uppercase)


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(as_column(text), string.ascii_uppercase, string.ascii_lowercase)


def label_key(label: ColumnOrName) -> Column:
    """Normalize a column label: lowercase ASCII letters and remove non-alphanumeric ASCII."""
    return regexp_replace(ascii_lower(label), r"[\p{ASCII}&&[^a-z0-9]]", "")


def standard_name(name: ColumnOrName) -> Column:
    """Strip leading qualifiers from a column name: ``Study.Samples.batch`` becomes ``batch``."""
    qualifier_pattern = "|".join(map(re.escape, QUALIFIERS))
    return regexp_replace(as_column(name), f"^(?:{qualifier_pattern})++", "")
