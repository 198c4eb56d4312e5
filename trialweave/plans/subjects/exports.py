"""Transform the quarterly clinical exports: one line per subject, plus name-value attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from trialweave.functions.dates import date_at_offset, parse_date
from trialweave.functions.text import decimal_number
from trialweave.operators.joins import join_lookup, substring_join, many_to_many_join
from trialweave.plans.subjects.roster import SUBJECT_KEYS

STATUS_ATTRIBUTE = "SUBJECT_STATUS"

# 1-based position of the date in an export's file name.
EXPORT_DATE_OFFSET = 25

_LINE_KEYS = ["source_file_rec_id", "origin_rec_id"]


def extract_recorded_statuses(
    studies: DataFrame,
    lines: DataFrame,
    attributes: DataFrame,
    *,
    keep_repeats: bool = False
) -> DataFrame:
    """Extract the status attributes of export lines for each study whose ID is in the file name.

    Returns the subject keys, ``source_file_name``, ``export_date`` and ``recorded_status``. Unless
    ``keep_repeats`` is set, lines and attributes are deduplicated before the join to avoid fan-out.
    """
    lines = lines.select(*_LINE_KEYS, "source_file_name", "screening_number").dropna()
    statuses = attributes.filter(col("attribute_name") == STATUS_ATTRIBUTE).select(
        *_LINE_KEYS, col("attribute_value").alias("recorded_status")
    )
    if not keep_repeats:
        lines = lines.distinct()
        statuses = statuses.distinct()
    recorded_statuses = many_to_many_join(lines, statuses, _LINE_KEYS)
    return substring_join(
        recorded_statuses, "source_file_name", studies.select("study_id")
    ).select(
        *SUBJECT_KEYS,
        "source_file_name",
        date_at_offset("source_file_name", EXPORT_DATE_OFFSET).alias("export_date"),
        "recorded_status",
    )


def pivot_attributes(lines: DataFrame, attributes: DataFrame) -> DataFrame:
    """Pivot the main attributes to typed columns per line, taking the max raw value of duplicates."""
    parsers = {
        STATUS_ATTRIBUTE: col,
        "CONSENT_DATE": parse_date,
        "WEIGHT_KG": decimal_number,
        "SMOKING_STATUS": col,
        "END_REASON": col,
    }
    name = col("attribute_name")
    value = col("attribute_value")
    pivoted = (
        attributes.filter(name.isin(*parsers))
        .groupBy(*_LINE_KEYS)
        .agg(
            *[
                F.max(when(name == attribute, value)).alias(attribute)
                for attribute in parsers
            ]
        )
        .select(
            *_LINE_KEYS,
            *[
                parse(attribute).alias(attribute.lower())
                for attribute, parse in parsers.items()
            ],
        )
    )
    return join_lookup(
        lines.select(*_LINE_KEYS, "source_file_name", "screening_number"),
        pivoted,
        _LINE_KEYS,
    )
