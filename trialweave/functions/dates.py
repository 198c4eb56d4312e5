"""Expressions for parsing dates and timestamps in vendor and spreadsheet formats.

Timestamps are timezone-naive, and results do not depend on the session time zone or parser policy.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    find_in_set,
    lit,
    make_dt_interval,
    regexp_replace,
    substr,
    substring,
    substring_index,
    upper,
    when,
)

from trialweave.functions.base import ColumnOrName, as_column, built_once

# Day 0 of spreadsheet serial dates.
SERIAL_EPOCH = "1899-12-30"

_MONTHS = "JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC"
_YEAR_PATTERN = r"(?!0000)(\d{4})"
_ISO_DATE_PATTERN = rf"^{_YEAR_PATTERN}-\d\d-\d\d"
_SLASH_DATE_PATTERN = rf"^(\d\d?)/(\d\d?)/{_YEAR_PATTERN}"
_MONTH_NAME_DATE_PATTERN = rf"^\d\d-[A-Za-z]{{3}}-{_YEAR_PATTERN}"
_COMPACT_DATE_PATTERN = rf"^{_YEAR_PATTERN}(\d\d)(\d\d)\z"
_OPTIONAL_TIME_PATTERN = r"(?: \d\d:\d\d(?::\d\d)?)?\z"
_SECONDS_PER_DAY = 86_400


@built_once
def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd``, ``M/d/yyyy`` or ``dd-MMM-yyyy``, with an optional ``HH:mm[:ss]``.

    Returns null for other formats and for invalid dates or times. The text is normalized and cast
    once, because trying each format in turn incurs an exception for every failed attempt.
    """
    text = as_column(text)
    from_month_name = concat_ws(
        "-",
        substring(text, 8, 4),
        find_in_set(upper(substring(text, 4, 3)), lit(_MONTHS)).cast("string"),
        concat(substring(text, 1, 2), substr(text, lit(12))),
    )
    from_slash_date = regexp_replace(text, _SLASH_DATE_PATTERN, "$3-$1-$2")
    return (
        when(text.rlike(_ISO_DATE_PATTERN + _OPTIONAL_TIME_PATTERN), text)
        .when(
            text.rlike(_MONTH_NAME_DATE_PATTERN + _OPTIONAL_TIME_PATTERN),
            from_month_name,
        )
        .when(text.rlike(_SLASH_DATE_PATTERN + _OPTIONAL_TIME_PATTERN), from_slash_date)
        .try_cast("timestamp_ntz")
    )


@built_once
def parse_date(text: ColumnOrName) -> Column:
    """Parse the text with :func:`parse_timestamp` and cast the result to a date."""
    return parse_timestamp(text).cast("date")


def parse_compact_date(text: ColumnOrName) -> Column:
    """Parse ``yyyyMMdd``, returning null unless the text is eight digits forming a valid date."""
    text = as_column(text)
    iso_date = regexp_replace(text, _COMPACT_DATE_PATTERN, "$1-$2-$3")
    return when(text.rlike(_COMPACT_DATE_PATTERN), iso_date.try_cast("date"))


@built_once
def date_at_offset(text: ColumnOrName, start: int) -> Column:
    """Parse ``yyyyMMdd`` from the eight characters at the 1-based position ``start``."""
    return parse_compact_date(substring(as_column(text), start, 8))


def is_serial_date(text: ColumnOrName) -> Column:
    """Check for a spreadsheet serial date: one to five digits and an optional fraction."""
    return as_column(text).rlike(r"^\d{1,5}(\.\d+)?\z")


@built_once
def repair_serial_date(text: ColumnOrName) -> Column:
    """Parse a spreadsheet serial date (to the nearest second) or a date string as a timestamp."""
    text = as_column(text)
    seconds = F.round(text.try_cast("decimal(26, 20)") * _SECONDS_PER_DAY).cast(
        "bigint"
    )
    from_serial = lit(SERIAL_EPOCH).cast("timestamp_ntz") + make_dt_interval(
        secs=seconds
    )
    return when(is_serial_date(text), from_serial).otherwise(parse_timestamp(text))


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring_index(as_column(timestamp).cast("string"), ".", 1)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds elapsed from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("bigint")
