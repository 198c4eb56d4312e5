"""Test cases for the landing zone jobs."""

import json

from tests.cases import STUDIES, Case, jan_date, jan_timestamp, rows

BIOPSY_HEADER = (
    "bx_date,bx_ref,study_id,subject_name,event_oid,bx_path_id,bx_tumor,bx_site,bx_location,"
    "bx_prep,bx_method\n"
)


def zone(text_by_path: dict[str, str | None]) -> dict[str, list[dict]]:
    """Build landing files under root directory ``r``, modified on consecutive days from 1 January."""
    files = [
        (f"r/{path}", text, jan_timestamp(day))
        for day, (path, text) in enumerate(text_by_path.items(), 1)
    ]
    return {"landing_files": rows("file_path file_text modified_at", *files)}


def make_rename_rules(*renames: str) -> str:
    """Return the JSON for a rule file with one column rename per ``old>new`` string."""
    keys = ["oldColumnName", "newColumnName"]
    return json.dumps([dict(zip(keys, rename.split(">"))) for rename in renames])


CASES = {
    "newest_file_per_dataset": Case(
        zone(
            dict.fromkeys(
                ["a/x_20240109.csv", "a/x_20240105.csv", "a/b/y.csv", "b/z.CSV", "c"]
            )
        ),
        [
            (
                "r/a",
                2,
                "r/a/x_20240105.csv",
                "x_20240105.csv",
                jan_date(5),
                jan_timestamp(2),
            ),
            ("r/b", 0, None, None, None, None),
        ],
    ),
    "dataset_delivery_report": Case(
        zone(
            {
                "b/x.csv": "",
                "a/x_20240109.csv": "1",
                "a/note": "",
                "a/x_20240105.csv": "1",
            }
        ),
        [("r/a", 2, 1, 1, 2, 28, False), ("r/b", 1, 0, 0, None, 31, True)],
    ),
    "superseded_snapshot_loss": Case(
        zone(
            {
                "a/repeats.csv": "x,y\n1,a\n1,a\n1,a\n2,NA,surplus",
                "a/wider.csv": "x,gone,x,x\n1,lost,p,NULL\n1,,other,also lost",
                "a/foreign.csv": "z\n1\nNA",
                "a/empty.csv": None,
                "a/subset.csv": 'y\n"a"\na',
                "a/current.csv": "y,x,x\na,1,p\na,1,q\n,2",
                "b/only.csv": "x\n1",
            }
        ),
        [
            ("r/a/repeats.csv", 4, 2, 1, 0, False),
            ("r/a/wider.csv", 2, 2, 1, 2, False),
            ("r/a/foreign.csv", 2, 0, 2, 1, False),
            ("r/a/empty.csv", 0, 0, 0, 0, True),
            ("r/a/subset.csv", 2, 1, 0, 0, True),
        ],
        "file_path record_count shared_columns lost_records dropped_cells is_covered",
    ),
    "input_manifests": Case(
        zone(
            dict.fromkeys(
                ["a/cytokine_20240101.csv", "b/cytokine_20230101.csv", "c/idmap.csv"]
            )
        ),
        [
            ("cytokine", "cytokine_20230101.csv", False),
            ("flow", "cytokine_20240101.csv", False),
        ],
        "manifest file_name written",
    ),
    "csv_header_labels": Case(
        zone(
            {
                "a/1.csv": '\ufeff\r\n a,"b,""c""\n",\r\n1,2',
                "a/2.csv": "",
                "a/3.csv": None,
            }
        ),
        [("r/a/1.csv", 1, " a"), ("r/a/1.csv", 2, 'b,"c"\n'), ("r/a/1.csv", 3, "")],
    ),
    "header_column_counts": Case(
        zone(
            {"_H_inv_res/1.csv": "a", "_H_inv_res/2.csv": 'a,"b,c",', "_inv/1.csv": "a"}
        ),
        [("inventory", "r/_H_inv_res/2.csv", 3), ("results", "r/_H_inv_res/2.csv", 3)],
        "dataset_kind file_path column_count",
    ),
    "header_label_counts": Case(
        zone({"_h_inv/1.csv": "old", "_h_inv/2.csv": "a,a,A", "_h_inv2/1.csv": "a"}),
        [("inventory", "a", 3), ("inventory", "A", 1)],
    ),
    "header_drift_history": Case(
        zone(
            {
                f"a/{i}.csv": header
                for i, header in enumerate(["a,b", "", "b,a", "b,a", "b,a,a", "B,a"])
            }
        ),
        [
            ("r/a/2.csv", "r/a", "r/a/0.csv", "order", [], []),
            ("r/a/4.csv", "r/a", "r/a/3.csv", "repeats", [], []),
            ("r/a/5.csv", "r/a", "r/a/4.csv", "labels", ["B"], ["b"]),
        ],
    ),
    "label_spelling_variants": Case(
        zone({"a/1.csv": "Study ID,study_id,é,-", "b/1.csv": "study_id,É,+"}),
        [
            ("Study ID", "studyid", 1, "study_id"),
            ("study_id", "studyid", 2, "study_id"),
        ],
    ),
    "rule_file_entries": Case(
        zone(
            {
                "a/1.json": '[{"op": "add", "newColumnName": "\\u00e9"}, {"oldColumnName": 5}]'
            }
        ),
        [("r/a/1.json", 1, "add", None, "é"), ("r/a/1.json", 2, None, None, None)],
    ),
    "rule_file_problems": Case(
        zone(
            {"a/1.json": None, "a/2.json": "[{}", "a/3.json": "[]", "a/old/4.json": ""}
        ),
        [("r/a", "r/a/1.json", "not_text"), ("r/a", "r/a/2.json", "not_json")],
    ),
    "rename_audit": Case(
        zone(
            {
                "_h_inv/1.json": make_rename_rules(
                    "a>Study.Sample.b", "a>b", "c>SampleType"
                )
            }
        ),
        [("a", "b"), ("c", "SampleType")],
    ),
    "rename_chain_resolution": Case(
        zone(
            {
                "a/2.json": make_rename_rules("b>a", "a>Study.c"),
                "a/1.json": make_rename_rules("a>b", "d>Study.a"),
            }
        ),
        [("r/a", "a", "c", 3), ("r/a", "b", "c", 2), ("r/a", "d", "a", 1)],
    ),
    "rename_conflicts": Case(
        zone(
            {
                "a/1.json": make_rename_rules("ID>tmp", "tmp>id", "ID>key"),
                "b/1.json": make_rename_rules("ID>Sample.name", "ID>name"),
                "c/1.json": make_rename_rules("ID>name"),
            }
        ),
        [("ID", "key", 1, "r/a", False), ("ID", "name", 2, "r/b", True)],
    ),
    "rule_coverage": Case(
        zone(
            {
                "a/1.csv": "x,new",
                "a/1.json": make_rename_rules("x>y", "y>z", "gone>z"),
                "b/1.csv": "x",
            }
        ),
        [("r/a", "new", "no_rule"), ("r/a", "gone", "no_column")],
    ),
    "label_synonym_groups": Case(
        zone(
            {
                "a/1.json": make_rename_rules("b>Study.c", "x>x"),
                "b/1.json": make_rename_rules("a>c"),
            }
        ),
        [
            ("a", "a", 3, False),
            ("b", "a", 3, False),
            ("c", "a", 3, True),
            ("x", "x", 1, True),
        ],
    ),
    "landing_conformance": Case(
        zone(
            {
                "a/x_20240101.csv": 'a,b\n1,2\n\n"1",2',
                "a/y.csv": "a, ,a\n1\n,,",
                "a/z.csv": None,
            }
        ),
        [
            ("r/a/x_20240101.csv", 2, 2, 0, 0, 0, 1, True, True),
            ("r/a/y.csv", 3, 2, 1, 1, 1, 0, False, False),
            ("r/a/z.csv", 0, 0, 0, 0, 0, 0, False, False),
        ],
    ),
    "landing_column_profile": Case(
        zone({"a/1.csv": "x,x\n-1.5,1/2/2024\n-1.5\nNA,é,surplus", "b/1.csv": "x,y"}),
        [("x", 2, 6, 2, 3, 2, 1, 8), ("y", 1, 0, 0, 0, 0, 0, None)],
    ),
    "inventory_files_union": Case(
        zone(
            {
                "_inv/1.csv": "Status,Specimen ID,x\nNA,1.0,y",
                "_inv/2.csv": "Specimen ID\n2\n3,z",
            }
        ),
        [
            ("1.csv", 1, "1.0", None, 1),
            ("2.csv", 1, "2", None, 0),
            ("2.csv", 2, "3", None, 0),
        ],
        "file_name record_number specimen_id specimen_status other_cells",
    ),
    "harmonized_inventory": Case(
        zone(
            {
                "_inv/1.csv": "Tube,specimen_id,Sample.received_date\n7.0,8,1/2/2024",
                "_inv/1.json": make_rename_rules("Tube>id", "id>Samples.specimen_id"),
            }
        ),
        [("r/_inv", 1, "7", None, None, None, jan_date(2), None)],
    ),
    "assay_files_unpivot": Case(
        zone({"_res/1.csv": "1,2,3,4,5,6,7,cd3,cd3\n,,a,,,,,1,<2\n,,b,,,,,NA"}),
        [(1, "a", 8, "cd3", "1"), (1, "a", 9, "cd3", "<2"), (2, "b", None, None, None)],
        "record_number sample_id label_position assay assay_result",
    ),
    "biopsy_extract": Case(
        {"studies": STUDIES}
        | zone({"_BIOPSY/1.csv": BIOPSY_HEADER + "1/2/2024 03:04,5.0,S\n,6,T"}),
        [("S", None, None, "5", *[None] * 6, jan_timestamp(2, 3, 4), "Tissue")],
    ),
    "biopsy_receipt_tracking": Case(
        zone(
            {
                "_BIOPSY/1.csv": "bx_ref\n1.0\n1\n2\nNA",
                "_inv/1.csv": "specimen_id\n1\n3",
            }
        ),
        [
            ("1", 2, 1, "received"),
            ("2", 1, 0, "not_received"),
            ("3", 0, 1, "not_recorded"),
        ],
    ),
}
