"""Test cases for the lab file and assay result jobs."""

from tests.cases import FILE, OLD_FILE, Case, jan_date, jan_timestamp, rows, subjects

OLD_PATH = OLD_FILE["file_path"]
PATH = FILE["file_path"]
ACTIVE = {"study_id": "ZT30100"}


def make_containers(columns: str, *values: tuple, **defaults: object) -> list[dict]:
    """Build container rows, by default for accession number 6 in the current file.

    Each tuple starts with the container number.
    """
    defaults = {"accession_number": "6", **FILE, **defaults}
    return rows(f"container_number {columns}", *values, **defaults)


CASES = {
    "lab_container_load": Case(
        {
            "lab_containers": make_containers("", ("9",), **OLD_FILE)
            + make_containers(
                "visit_code visit_time",
                ("1.0", "*W4*", "1/6/2024 08:30"),
                ("NA", "", "soon"),
            )
        },
        [
            ("601", "W4", jan_timestamp(6, 8, 30), jan_date(2)),
            (None, None, None, jan_date(2)),
        ],
        "specimen_id visit_code visit_time file_date",
    ),
    "specimen_class_decode": Case(
        {
            "lab_containers": make_containers(
                "specimen_class", ("1", "SM12/X"), ("2", "SM01"), ("3", "SM08")
            )
        },
        [
            ("S", "601", "SM12", "Plasma", "EOI"),
            ("S", "602", "SM01", "Serum", ""),
            ("S", "603", "SM08", None, None),
        ],
    ),
    "timepoint_completeness": Case(
        {
            "lab_containers": make_containers(
                "specimen_class specimen_status",
                *[
                    ("1", "SM11", None),
                    ("1", "SM11", None),
                    ("2", "SM12", "x"),
                    ("3", "SM13", "x"),
                ],
                *[("4", "SM02", "x"), ("5", "SM07", "x"), ("6", "SM03", "Rejected")],
                screening_number="1",
                visit_code="W1",
                receipt_date="1/1/2024",
            )
        },
        [
            ("S", "1", "W1", "Plasma", 1, 1, 0, 1, True),
            ("S", "1", "W1", "Serum", 2, 0, 0, 0, False),
        ],
    ),
    "lab_weekly_backlog": Case(
        {
            "lab_containers": make_containers(
                "receipt_date shipped_time",
                *[
                    ("1", "1/7/2024", "1/15/2024"),
                    ("1", "1/9/2024", ""),
                    ("2", "1/2/2024", ""),
                ],
                *[("3", "1/3/2024", "12/1/2023"), ("4", "", "1/30/2024")],
            )
        },
        [
            ("S", jan_date(1), 3, 1, 2),
            ("S", jan_date(8), 0, 0, 2),
            ("S", jan_date(15), 0, 1, 1),
        ],
    ),
    "lab_snapshot_changes": Case(
        {
            "lab_containers": make_containers(
                "receipt_date", ("1", "1/2/2024"), ("2", ""), **OLD_FILE
            )
            + make_containers("receipt_date", ("3", ""), **OLD_FILE)
            + make_containers(
                "receipt_date", ("1.0", "2024-01-02"), ("2", "1/5/2024"), ("4", "")
            )
        },
        [
            ("602", "changed", jan_date(5)),
            ("603", "removed", None),
            ("604", "added", None),
        ],
        "specimen_id change_kind new_receipt_date",
    ),
    "lab_container_upsert": Case(
        {
            "lab_containers": make_containers(
                "specimen_status", ("1", "Stored"), ("2", "Stored"), **OLD_FILE
            )
            + make_containers(
                "specimen_status",
                ("1", ""),
                ("3", "Rejected"),
                ("3", "Shipped"),
                ("", "x"),
            )
        },
        [
            ("S", "601", None, None, OLD_PATH, PATH, 2, False),
            ("S", "602", "Stored", None, OLD_PATH, OLD_PATH, 1, True),
            ("S", "603", "Shipped", None, PATH, PATH, 1, False),
        ],
    ),
    "lab_quality_report": Case(
        {
            **subjects("screening_number", ("1",)),
            "lab_containers": make_containers(
                "screening_number collection_date receipt_date",
                *[("1", "1", "1/1/2024", "NA"), ("", "", "", ""), ("2", "1", "", "")],
                *[
                    ("2", "9", "", ""),
                    ("3", "1", "soon", ""),
                    ("4", "1", "1/2/2024", "1/1/2024"),
                ],
            ),
        },
        [("S", 6, 1, 2, 1, 1, 1, 1, 1)],
    ),
    "freshness_gated_publish": Case(
        {
            "lab_containers": make_containers(
                "specimen_status", ("1", "old"), **OLD_FILE
            )
            + make_containers("specimen_status", ("1", "new"), ("2", "new"), ("3", ""))
            + make_containers(
                "specimen_status", ("1", "old"), **OLD_FILE | {"study_id": "T"}
            )
            + make_containers(
                "specimen_status",
                ("1", "stale"),
                study_id="T",
                file_modified=jan_timestamp(31),
            )
        },
        [
            ("S", "new", 2, PATH, True),
            ("S", None, 1, PATH, True),
            ("T", "old", 1, OLD_PATH, False),
        ],
    ),
    "study_extract_refresh": Case(
        {
            "lab_containers": make_containers("", ("1",), **OLD_FILE)
            + make_containers("", ("2",))
            + make_containers("", ("3",), **OLD_FILE | ACTIVE)
            + make_containers("", ("4",), **ACTIVE)
        },
        [("s", "a_20240301.csv", "601"), ("zt30100", "b_20240102.csv", "604")],
        "extract_study file_name specimen_id",
    ),
    "assay_result_tracing": Case(
        {
            "lab_containers": make_containers(
                "screening_number", ("9", "1"), **OLD_FILE
            )
            + make_containers(
                "screening_number visit_code specimen_status",
                *[
                    ("1", "1", "W1*", ""),
                    ("1", "", "", ""),
                    ("2", "1", "", ""),
                    ("2", "2", "", ""),
                ],
                *[("3", "1", "W2", "Rejected"), ("4", "1", "W1", "Rejected")],
            ),
            "assay_results": rows(
                "sample_id",
                *zip(["601.0", "601", "602", "603", "604", "609", "777", "NA"]),
                study_id="S",
                screening_id="1.0",
                visit_code="W1",
            ),
        },
        [
            *[("601", "1", "traced")] * 2,
            ("602", "1", "subject_mismatch"),
            ("603", "1", "visit_mismatch"),
            ("604", "1", "rejected_specimen"),
            ("609", None, "withdrawn"),
            ("777", None, "unknown_specimen"),
            (None, None, "unidentified"),
        ],
        "sample_id lab_screening_number outcome",
    ),
    "assay_unpivot": Case(
        {
            "assay_results": rows(
                "sample_id cd3 il6", ("a", 1.5, "<0.5"), ("b", float("nan"), None)
            )
        },
        [("a", "cd3", "1.5"), ("a", "il6", "<0.5"), ("b", None, None)],
        "sample_id assay assay_result",
    ),
    "assay_summary_by_arm": Case(
        {
            **subjects("screening_number arm_name", ("1", "earlier"), ("1", "A")),
            "assay_results": rows(
                "screening_id cd3",
                *[("1", level) for level in (1.0, 1.0, 2.0, 4.0, 9.0, float("inf"))],
                ("2", 5.0),
                study_id="S",
            ),
        },
        [
            ("S", "A", None, "cd3", 4, 4.0, 3.0, 1.0, 9.0),
            ("S", None, None, "cd3", 1, 5.0, 5.0, 5.0, 5.0),
        ],
    ),
    "assay_change_from_baseline": Case(
        {
            "assay_results": rows(
                "visit_code cd3 cd4",
                *[
                    ("SCR", 1.0, 0.0),
                    ("SCR", 1.0, 0.0),
                    ("SCR", 3.0, None),
                    ("W1", 5.0, 7.0),
                ],
                study_id="S",
                screening_id="1",
            )
        },
        [
            ("S", "1", "W1", "cd3", 2.0, 5.0, 2.5),
            ("S", "1", "W1", "cd4", 0.0, 7.0, None),
        ],
    ),
}
