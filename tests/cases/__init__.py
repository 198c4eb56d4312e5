"""Small test inputs for the jobs with exact results, with hand-computed expected output."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime

OLD_FILE = {
    "study_id": "S",
    "file_path": "d/a_20240301.csv",
    "file_modified": datetime(2024, 1, 1),
}
FILE = {
    "study_id": "S",
    "file_path": "d/b_20240102.csv",
    "file_modified": datetime(2024, 2, 1, 6),
}
STUDIES = [{"study_rec_id": 1, "study_id": "S"}]


@dataclass(frozen=True)
class Case:
    """A job's input ``tables`` and ``expected`` output rows.

    ``shown`` lists the columns to compare, separated by spaces. If empty, all columns are compared.
    """

    tables: Mapping[str, Sequence[Mapping]]
    expected: Sequence[tuple]
    shown: str = ""


def rows(columns: str, *values: tuple, **defaults: object) -> list[dict]:
    """Build rows from ``values`` for the space-separated ``columns``, on top of ``defaults``."""
    return [
        {**defaults, **dict(zip(columns.split(), row, strict=True))} for row in values
    ]


def with_row_numbers(key_column: str, table: Sequence[Mapping]) -> list[dict]:
    """Return the rows with a 1-based row number in ``key_column``."""
    return [{**row, key_column: row_number} for row_number, row in enumerate(table, 1)]


def subjects(columns: str, *values: tuple) -> dict[str, list[dict]]:
    """Build the studies and subjects tables, with subject record ids starting at 1."""
    records = with_row_numbers("patient_rec_id", rows(columns, *values, study_rec_id=1))
    return {"studies": STUDIES, "subjects": records}


def exports(*records: tuple[str, int, str]) -> dict[str, list[dict]]:
    """Build the study's export tables from (screening number, day in January, status) tuples."""
    join_keys = [
        {"source_file_rec_id": 1, "origin_rec_id": index}
        for index in range(len(records))
    ]
    return {
        "source_subjects": [
            {
                **key,
                "screening_number": subject,
                "source_file_name": f"{'S':_<24}{jan_date(day):%Y%m%d}",
            }
            for key, (subject, day, _) in zip(join_keys, records)
        ],
        "source_attributes": [
            {**key, "attribute_name": "SUBJECT_STATUS", "attribute_value": status}
            for key, (_, _, status) in zip(join_keys, records)
        ],
    }


def jan_date(day: int) -> date:
    """Return a date in January 2024. The month starts on a Monday."""
    return date(2024, 1, day)


def jan_timestamp(day: int, *time_parts: int) -> datetime:
    """Return a timestamp in January 2024."""
    return datetime(2024, 1, day, *time_parts)
