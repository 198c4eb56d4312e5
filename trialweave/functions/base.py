"""Small helpers shared by the other expression modules."""

from collections.abc import Callable, Mapping
from functools import lru_cache, wraps

from pyspark.sql import Column
from pyspark.sql.functions import col, create_map, lit, try_element_at

ColumnOrName = Column | str

_EXPRESSION_CACHE_SIZE = 1024


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder for calls that pass only column names and constants.

    Each step of an expression takes several JVM calls, so rebuilding a date parser for every
    delivery or batch can cost more than processing the rows. ``Column`` arguments bypass the cache.
    """
    cached_build = lru_cache(_EXPRESSION_CACHE_SIZE, typed=True)(build)

    @wraps(build)
    def wrapper(*args: object, **kwargs: object) -> Column:
        is_cacheable = all(
            isinstance(value, (str, int)) for value in (*args, *kwargs.values())
        )
        return (cached_build if is_cacheable else build)(*args, **kwargs)

    return wrapper


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats its dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


@built_once
def as_column(value: ColumnOrName) -> Column:
    """Convert a literal column name to a ``Column``, or return a ``Column`` unchanged."""
    return col(quoted(value)) if isinstance(value, str) else value


def map_lookup(key: ColumnOrName, mapping: Mapping) -> Column:
    """Look up ``key`` in a small static mapping, returning null if it is not found."""
    entries = (item for entry in mapping.items() for item in entry)
    return try_element_at(_literal_map(*entries), as_column(key))


@built_once
def _literal_map(*entries: object) -> Column:
    return create_map(*map(lit, entries))
