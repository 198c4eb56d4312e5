"""Expressions for extracting the components of a slash-separated file path."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    concat,
    lit,
    ltrim,
    split,
    substr,
    substring_index,
    when,
)

from trialweave.functions.base import ColumnOrName, as_column, built_once
from trialweave.functions.dates import parse_compact_date


@built_once
def file_name(path: ColumnOrName) -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(as_column(path), "/", -1)


def file_stem(path: ColumnOrName) -> Column:
    """Return the file name up to its first dot."""
    return substring_index(file_name(path), ".", 1)


@built_once
def file_extension(path: ColumnOrName) -> Column:
    """Return the last extension with its dot, or ``''`` if none. Leading dots are ignored."""
    name = ltrim(file_name(path), lit("."))
    extension = concat(lit("."), substring_index(name, ".", -1))
    return when(name.contains("."), extension).when(name.isNotNull(), "")


@built_once
def file_date(path: ColumnOrName) -> Column:
    """The date in a name such as ``containers_20201110.csv``, or null if it has none."""
    suffix = substring_index(file_name(path), "_", -1)
    return parse_compact_date(substring_index(suffix, ".", 1))


@built_once
def relative_path(path: ColumnOrName, root: str) -> Column:
    """Return the path relative to ``root``, or null if it is not under that directory."""
    path = as_column(path)
    prefix = root.rstrip("/") + "/"
    return when(path.startswith(prefix), substr(path, lit(len(prefix) + 1)))


def folder_segments(path: ColumnOrName) -> Column:
    """Return the path segments excluding the file name, outermost first."""
    segments = split(as_column(path), "/")
    return F.slice(segments, 1, array_size(segments) - 1)
