"""Test cases for the biorepository sample jobs."""

from tests.cases import FILE, STUDIES, Case, exports, jan_date, rows, subjects
from tests.cases.lab_cases import make_containers

SHIPPED = {"shipped_to": "Central Biorepository"}


def samples(columns: str, *values: tuple) -> dict[str, list[dict]]:
    """Build the current sample list. Each tuple starts with the barcode and parent barcode."""
    return {"repo_samples": rows(f"barcode parent_barcode {columns}", *values, **FILE)}


CASES = {
    "sample_list_load": Case(
        samples(
            "screening_number received_date", ("7.0", "NULL", "7.0", "02-jan-2024")
        ),
        [("7.0", None, "7", jan_date(2), "b_20240102.csv")],
        "barcode parent_barcode screening_number received_date file_name",
    ),
    "specimen_lineage": Case(
        samples(
            "sample_type", *[(*edge, "Serum") for edge in (("a", ""), "ba", "ca", "dc")]
        ),
        [("a", "b", None), ("a", "c", None)],
        "l1_barcode l2_barcode l3_barcode",
    ),
    "lineage_exclusions": Case(
        samples(
            "sample_type",
            *[("a", "", "Serum"), ("b", "a", "Serum"), ("c", "b", "Serum")],
            *[("d", "a", "Blood"), ("e", "lost", "Serum"), ("f", "", "Saliva")],
        ),
        [
            ("c", "out_of_reach"),
            ("d", "parent_other_type"),
            ("e", "parent_missing"),
            ("f", "unlisted_type"),
        ],
        "barcode reason",
    ),
    "aliquot_availability": Case(
        samples(
            "sample_status storage_location received_date",
            ("split", "", "Available", "F1/a", "1/1/2024"),
            *[("b", "split", "Available", "F1/b", "1/3/2024")] * 2,
            ("c", "", "Available", "F1", "1/2/2024"),
            ("d", "split", "Consumed", "F1", ""),
            ("e", "split", "Available", "", ""),
        ),
        [("S", None, "F1", 2, jan_date(2)), ("S", None, None, 1, None)],
    ),
    "lineage_full_depth": Case(
        samples(
            "", ("a", ""), ("z", ""), "ba", "cb", "cz", "db", "dc", ("e", "lost"), "ff"
        ),
        [
            *[
                ("a", "a", 0),
                ("z", "z", 0),
                ("b", "a", 1),
                ("c", "z", 1),
                ("d", "a", 2),
            ],
            *[("e", None, None), ("f", None, None)],
        ],
        "barcode root_barcode generations",
    ),
    "testing_pick_list": Case(
        {
            "studies": STUDIES,
            **exports(("gone", 1, "Consent Withdrawn")),
            "lab_containers": make_containers(
                "screening_number visit_code",
                *[("1", "1", "V"), ("1", "1", "NA"), ("2", "2", "V"), ("2", "2", "W")],
                ("3", "gone", "V"),
            ),
            "repo_samples": rows(
                """barcode parent_barcode sample_type received_date storage_location
                screening_number""",
                ("601", "", "Serum", "1/1/2024", "F0", ""),
                ("a", "601", "Serum", "", "F1", ""),
                *[("b", "601", "Serum", "1/3/2024", "F9", "")] * 2,
                ("c", "601", "Serum", "1/3/2024", "F2", ""),
                ("lost", "601", "Serum", "1/2/2024", "", ""),
                ("mixed up", "601", "Serum", "1/2/2024", "F1", "gone"),
                ("below it", "mixed up", "Serum", "1/2/2024", "F1", ""),
                ("d", "601", "Urine", "", "F5", ""),
                *[
                    (root, "", "Serum", "1/1/2024", "F1", "")
                    for root in ("602", "603", "604")
                ],
                sample_status="Available",
                **FILE,
            ),
        },
        [
            ("S", "1", "V", "Urine", "d", "601", None, "F5", 0, 1),
            ("S", "1", "V", "Serum", "b", "601", jan_date(3), "F9", 2, 2),
        ],
    ),
    "specimen_subject_recovery": Case(
        subjects("screening_number patient_number", ("2", "P"), ("3", "Q"), ("4", "Q"))
        | {
            "lab_containers": make_containers(
                "screening_number patient_id", ("1", "1", "P"), ("2", "", "P")
            )
        }
        | samples(
            "enrollment_number",
            *[("601", "", ""), ("a", "601", ""), ("b", "a", ""), ("twin", "601", "Q")],
            *[
                ("pool", "601", ""),
                ("pool", "602", ""),
                ("near", "602", ""),
                ("near", "b", ""),
            ],
            *[("c", "twin", ""), ("x", "y", ""), ("y", "x", "unknown")],
        ),
        [
            *[
                ("602", "2", "patient_number", 0, 1),
                ("twin", None, "patient_number", 0, 2),
            ],
            *[("a", "1", "ancestor", 1, 1), ("b", "1", "ancestor", 2, 1)],
            *[("pool", None, "ancestor", 1, 2), ("near", "2", "ancestor", 1, 1)],
            ("c", None, "ancestor", 1, 2),
            *[("x", None, "none", None, 0), ("y", None, "none", None, 0)],
        ],
        "specimen_id screening_number basis generations candidates",
    ),
    "lineage_cycles": Case(
        samples("", "bc", "cd", "db", "ab", "de", "ee", "fg"),
        [
            ("S", "b", "b", 3),
            ("S", "c", "b", 3),
            ("S", "d", "b", 3),
            ("S", "e", "e", 1),
        ],
    ),
    "consent_withdrawal_recall": Case(
        {"studies": STUDIES}
        | exports(
            ("1", 1, "Consent Withdrawn"), ("1", 2, "Completed"), ("2", 1, "Completed")
        )
        | samples(
            "screening_number sample_status",
            *[("a", "", "1", ""), ("b", "a", "", "Available"), ("c", "b", "2", "")],
            ("d", "", "2", "Available"),
        ),
        [("a", True, False), ("b", False, True), ("c", False, False)],
        "barcode is_labelled is_available",
    ),
    "specimen_reconciliation": Case(
        {
            "lab_containers": make_containers(
                "screening_number", ("1", "1"), ("1", "2"), "21", "31"
            )
        }
        | samples(
            "screening_number",
            *[("601", "", "1.0"), ("602", "", "2"), ("603", "601", "1"), ("x", "", "")],
        ),
        [
            ("S", "601", 2, 1, "1", "1", "matched"),
            ("S", "602", 1, 1, "1", "2", "subject_mismatch"),
            ("S", "603", 1, 0, "1", None, "lab_only"),
            ("S", "x", 0, 1, None, None, "repo_only"),
        ],
    ),
    "visit_count_reconciliation": Case(
        {
            "lab_containers": make_containers(
                "visit_description", ("1", "W1*"), ("2", "W1"), **SHIPPED
            )
            + make_containers("visit_description", ("3", "W1")),
            **samples("visit_name", ("a", "", "w1"), ("b", "a", "w1"), ("c", "", "w2")),
        },
        [("S", None, "W1", 2, 1, 1), ("S", None, "W2", 0, 1, -1)],
    ),
    "overdue_shipments": Case(
        {
            "lab_containers": make_containers(
                "shipped_time",
                *[("1", "1/17/2024 23:59"), ("1", "1/30/2024"), ("2", "1/18/2024")],
                ("3", "1/1/2024"),
                **SHIPPED,
            ),
            **samples("", ("603", "any")),
        },
        [("S", "601", None, jan_date(17), 1)],
    ),
    "specimen_turnaround": Case(
        {
            "lab_containers": make_containers(
                "receipt_date shipped_time",
                *[("1", "1/2/2024", "1/5/2024"), ("2", "1/3/2024", "1/1/2024")],
                ("3", "1/10/2024", ""),
                collection_date="1/1/2024",
            ),
            **samples("received_date", ("601", "", "2/1/2024")),
        },
        [
            ("S", "site_to_lab", jan_date(1), 3, 4.0, 2, 9, 9),
            ("S", "at_lab", jan_date(1), 1, 3.0, 3, 3, 3),
            ("S", "lab_to_repo", jan_date(1), 1, 27.0, 27, 27, 27),
        ],
    ),
    "barcode_typo_candidates": Case(
        {
            "lab_containers": make_containers(
                "screening_number", ("1", "1"), ("2", "2"), ("3", "1")
            )
        }
        | samples(
            "screening_number", ("60", "", "1"), ("603", "", "1"), ("061", "", "1")
        ),
        [("S", "60", "601", True, 2), ("S", "60", "602", False, 2)],
    ),
}
