"""Test cases for the subject jobs."""

from datetime import timedelta

from tests.cases import (
    FILE,
    OLD_FILE,
    STUDIES,
    Case,
    exports,
    jan_date,
    with_row_numbers,
    rows,
    subjects,
)

RANDOMIZATION = "Randomization Visit"
FAILURE = "Screen Failure"


def visits(*values: tuple) -> dict[str, list[dict]]:
    return {
        "visits": with_row_numbers(
            "visit_id", rows("patient_rec_id visit_name visit_date", *values)
        )
    }


def expected_weekly_outcomes(subject: str, outcome: str, first: int) -> list[tuple]:
    """Build an expected row with ``outcome`` and no visit for each planned week from ``first`` on."""
    planned_weeks = (2, 4, 8, 12, 16, 20, 24, 32, 40, 48, 52)
    return [
        (subject, f"Week {week}", None, outcome)
        for week in planned_weeks
        if week >= first
    ]


CASES = {
    "subject_status": Case(
        subjects("screening_number", ("1",), ("2",), ("3",))
        | visits(
            (1, "Screening", jan_date(1)),
            (2, "Screening", jan_date(5)),
            (2, FAILURE, jan_date(5)),
        )
        | exports(("1", 3, "On Treatment"), ("1", 9, "Completed")),
        [
            ("1", "On Treatment", jan_date(3)),
            ("1", "Completed", jan_date(9)),
            ("2", FAILURE, jan_date(31)),
            ("3", "OTHER", jan_date(31)),
        ],
        "screening_number subject_status file_date",
    ),
    "subject_visits": Case(
        subjects("screening_number", ("9",), ("10",))
        | visits(
            (1, "b", jan_date(2)),
            (1, "a", jan_date(2)),
            (1, "c", None),
            (404, "lost", jan_date(1)),
        )
        | {"studies": [*STUDIES, {"study_rec_id": 2, "study_id": "bare"}]},
        [
            ("S", 1, "10", None, None),
            ("S", 2, "9", "c", None),
            ("S", 3, "9", "a", jan_date(2)),
            ("S", 4, "9", "b", jan_date(2)),
            ("bare", 1, None, None, None),
        ],
    ),
    "visit_schedule_adherence": Case(
        subjects(
            "screening_number",
            ("moved",),
            ("moved",),
            ("left",),
            ("absent",),
            ("screened",),
        )
        | visits(
            *[
                (1, RANDOMIZATION, jan_date(1)),
                (2, RANDOMIZATION, jan_date(9)),
                (1, "Week 4", jan_date(25)),
            ],
            *[
                (1, "Week 2", jan_date(18)),
                (2, "Week 2", jan_date(12)),
                (2, "Week 2", jan_date(2)),
            ],
            *[
                (3, RANDOMIZATION, jan_date(1)),
                (3, "Early Termination", jan_date(19)),
                (3, "Week 2", None),
            ],
            *[
                (4, RANDOMIZATION, jan_date(1) - timedelta(1)),
                (4, "Week 2", jan_date(18)),
            ],
            (5, "Week 2", jan_date(15)),
        ),
        [
            *[("moved", "Week 2", -3, "in_window"), ("moved", "Week 4", -4, "early")],
            *[("absent", "Week 2", 4, "late"), ("absent", "Week 4", None, "missed")],
            *[
                ("left", "Week 2", None, "missed"),
                *expected_weekly_outcomes("left", "ended", 4),
            ],
            *expected_weekly_outcomes("moved", "pending", 8),
            *expected_weekly_outcomes("absent", "pending", 8),
        ],
        "screening_number visit_name days_off outcome",
    ),
    "enrollment_summary": Case(
        subjects(
            "site_country site_number",
            ("FR", "1"),
            ("FR", "1"),
            ("FR", "2"),
            (None, None),
        )
        | visits(
            (1, FAILURE, None),
            (1, RANDOMIZATION, None),
            (2, FAILURE, None),
            (3, "x", None),
        ),
        [
            ("site", "S", "FR", "1", 2, 1, 1, 0, 0.5),
            ("site", "S", "FR", "2", 1, 0, 0, 0, None),
            ("site", "S", None, None, 1, 0, 0, 1, None),
            ("country", "S", "FR", None, 3, 1, 1, 0, 0.5),
            ("country", "S", None, None, 1, 0, 0, 1, None),
            ("study", "S", None, None, 4, 1, 1, 1, 0.5),
            ("total", None, None, None, 4, 1, 1, 1, 0.5),
        ],
    ),
    "subject_attributes_wide": Case(
        {
            "source_subjects": rows("origin_rec_id", (1,), (2,), source_file_rec_id=1),
            "source_attributes": rows(
                "origin_rec_id attribute_name attribute_value",
                (1, "SUBJECT_STATUS", "Completed"),
                (1, "SUBJECT_STATUS", "On Treatment"),
                (1, "CONSENT_DATE", "05-JAN-2024"),
                (1, "WEIGHT_KG", "70.5"),
                (2, "WEIGHT_KG", "70 kg"),
                (2, "subject_status", "Completed"),
                source_file_rec_id=1,
            ),
        },
        [(1, "On Treatment", jan_date(5), 70.5), (2, None, None, None)],
        "origin_rec_id subject_status consent_date weight_kg",
    ),
    "subject_status_conflicts": Case(
        subjects("screening_number", ("fine",), ("late",), ("silent",), ("screened",))
        | visits(
            (1, RANDOMIZATION, jan_date(5)),
            (2, RANDOMIZATION, jan_date(6)),
            (3, RANDOMIZATION, None),
        )
        | exports(
            *[
                (subject, 5, "Completed")
                for subject in ("fine", "late", "screened", "stranger")
            ],
            ("late", 2, "On Treatment"),
        ),
        [
            ("S", "late", "visit_after_end", "Completed", jan_date(5), jan_date(6)),
            ("S", "silent", "no_recorded_status", None, None, None),
            ("S", "screened", "not_randomized", "Completed", jan_date(5), None),
            ("S", "stranger", "unknown_subject", "Completed", jan_date(5), None),
        ],
    ),
    "subject_status_history": Case(
        {"studies": STUDIES}
        | exports(
            ("1", 1, "a"), ("1", 2, "a"), ("1", 3, "a"), ("1", 3, "b"), ("1", 7, "a")
        ),
        [
            ("S", "1", jan_date(1), jan_date(3), "a", 2),
            ("S", "1", jan_date(3), jan_date(7), "b", 1),
            ("S", "1", jan_date(7), None, "a", 1),
        ],
    ),
    "subject_source_coverage": Case(
        {
            **subjects("screening_number", ("1",), ("1",), ("2",), (None,)),
            "lab_containers": rows("screening_number", ("1.0",), ("1",), **FILE)
            + rows("screening_number", ("2",), **OLD_FILE),
            "repo_samples": rows("screening_number", ("1",), ("NA",), **FILE),
            "assay_results": rows("screening_id", ("1.0",), study_id="S"),
        },
        [
            ("S", "1", 2, 2, 1, 0, "both"),
            ("S", "2", 1, 0, 0, 0, "warehouse_only"),
            ("S", "1.0", 0, 0, 0, 1, "vendor_only"),
        ],
    ),
    "subject_identity_groups": Case(
        {
            **subjects("screening_number patient_number", ("1", "50"), ("50", "60")),
            "lab_containers": rows(
                "screening_number patient_id", ("2", "50.0"), **FILE
            ),
            "repo_samples": rows(
                "screening_number enrollment_number", ("2", "51"), **FILE
            ),
        },
        [
            ("S", "1", "1", 2, 2, True),
            ("S", "2", "1", 2, 2, True),
            ("S", "50", "50", 1, 1, False),
        ],
    ),
    "visits_without_specimens": Case(
        {
            **subjects("screening_number", ("1",)),
            **visits(
                (1, "v", jan_date(4)),
                (1, None, jan_date(5)),
                (1, FAILURE, jan_date(9)),
                (1, "x", jan_date(24)),
            ),
            "lab_containers": rows(
                "collection_date",
                ("1/1/2024",),
                ("2024-01-20",),
                screening_number="1",
                **FILE,
            ),
        },
        [
            (2, "S", "1", None, jan_date(5), jan_date(1), jan_date(20)),
            (4, "S", "1", "x", jan_date(24), jan_date(20), None),
        ],
    ),
    "csv_export_round_trip": Case(
        subjects(
            "site_name dob", (' a,"b"\n', jan_date(1)), ("NA", None), ("007", None)
        ),
        [(1, ' a,"b"\n', jan_date(1)), (2, None, None), (3, "007", None)],
        "patient_rec_id site_name dob",
    ),
}
