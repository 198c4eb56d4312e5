"""Projections that validate column names and support names containing dots or spaces."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from trialweave.functions.base import quoted
from trialweave.functions.paths import file_date, file_name


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, columns: Sequence[str], source: str):
        super().__init__(f"{source} lacks the required columns: {', '.join(columns)}")
        self.columns = list(columns)


def require_columns(
    available: Sequence[str], required: Iterable[str], source: str = "The input"
) -> None:
    """Raise :class:`MissingColumnsError` listing any ``required`` columns not in ``available``."""
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(missing, source)


def keep_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns in the given order, raising if any is missing."""
    require_columns(rows.columns, names)
    return rows.select(*map(quoted, names))


def drop_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns. Unlike ``DataFrame.drop``, raise if any is missing."""
    require_columns(rows.columns, names)
    return rows.drop(*names)


def rename_columns(rows: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so that two can swap names. Unknown names are ignored."""
    return rows.toDF(*[names.get(name, name) for name in rows.columns])


def prefix_columns(rows: DataFrame, prefix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Prepend ``prefix`` to every column name except those in ``keep``."""
    return rename_columns(
        rows, {name: prefix + name for name in rows.columns if name not in keep}
    )


def add_provenance_columns(rows: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Add the ``file_name`` and ``file_date`` of each row's source file."""
    return rows.withColumns(
        {"file_name": file_name(path_col), "file_date": file_date(path_col)}
    )
