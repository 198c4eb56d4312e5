"""Small random tables dominated by nulls, ties, duplicates, cycles and malformed values.

All data is synthetic, and the corrupted file contents and image headers are deliberate.
Values are sampled from short lists so that keys collide often.
"""

import csv
import io
import json
import random
import struct
from datetime import date, datetime, timedelta

from trialweave.settings import IMAGE_MOUNT

MISSING_VALUES = [None, "", "NA", "N/A", "NULL", "NaN"]
STUDIES = ["ZT30100", "ZT30100", "ZT30137", "zt30100"]
SUBJECTS = ["1", "1", "2", "3", "4", "5", "6", "10", "007", "2.0", " 1", "é"]
VISITS = [
    "Screening",
    "Screen Failure",
    "Re-Screened",
    "Randomization Visit",
    "Week 4",
    "wéek 4 ",
]
DATE_STRINGS = [
    *[f"2023-0{month}-1{day}" for month in (6, 7) for day in range(5)],
    *[
        "6/9/2023",
        "07/04/2023 09:30",
        "03-jul-2023",
        "12-MAR-2023 02:30:00",
        "2024-01-18 23:59",
    ],
    *[
        "2023-02-30",
        "13/13/2023",
        "01-Foo-2023",
        "2023-06-10 24:00",
        "2023-6-1",
        "2023-06-10\n",
    ],
]
# The first timestamp does not exist in time zones that start daylight saving on that day.
TIMESTAMPS = [
    datetime(2021, 3, 14, 2, 30),
    datetime(2021, 12, 31, 23, 59, 59, 999_999),
    datetime(2022, 1, 1),
    datetime(2022, 11, 6, 1, 30, 0, 500_000),
    datetime(2023, 7, 1),
    datetime(2024, 1, 30),
    datetime(2024, 2, 1, 6),
]
COLUMN_LABELS = [
    *[
        "Specimen ID",
        "specimen id",
        "Study ID",
        "Screening ID",
        "Visit Code",
        "Received Date",
    ],
    *[
        "Status",
        "specimen_id",
        "Samples.received_date",
        "tmp",
        "",
        " ",
        "x,y",
        'a "b"\nc',
        "É-x",
    ],
    *["subject", "date", "reading", "é x", "Éx"],
]
RENAME_TARGETS = [
    "Study.Samples.specimen_id",
    "study_id",
    "Sample.screening_id",
    "SampleType",
    *COLUMN_LABELS,
]
BIOPSY_LABELS = (
    """study_id subject_name event_oid bx_ref bx_path_id bx_tumor bx_site bx_location
    bx_prep bx_method bx_date""".split()
)


def make_tiff_header(
    description: str | None, byte_order: str = "<", *, text_first: bool = False
) -> bytes:
    """Build the leading bytes of a classic TIFF file with a width and an optional description."""
    text = b"" if description is None else description.encode() + b"\0"
    entries = [struct.pack(f"{byte_order}HHII", 256, 4, 1, 640)]
    ifd_offset = 8 + len(text) if text_first else 8
    if text:
        pointer = struct.pack(f"{byte_order}I", 8 if text_first else 38)
        value = text.ljust(4, b"\0") if len(text) <= 4 else pointer
        entries.append(struct.pack(f"{byte_order}HHI", 270, 2, len(text)) + value)
    header = (b"II" if byte_order == "<" else b"MM") + struct.pack(
        f"{byte_order}HI", 42, ifd_offset
    )
    ifd = struct.pack(f"{byte_order}H", len(entries)) + b"".join(entries) + bytes(4)
    return header + (text + ifd if text_first else ifd + text)


def to_csv_text(rows: list[list[str]], line_terminator: str = "\n") -> str:
    """Serialize rows as CSV text."""
    lines = []
    for row in rows:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\r\n").writerow(row)
        lines.append(buffer.getvalue().removesuffix("\r\n") + line_terminator)
    return "".join(lines)


def generate_fuzz_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random rows for every raw table, keyed by table name."""
    rng = _RandomRowGenerator(seed)
    return {
        **_generate_warehouse_tables(rng),
        **_generate_vendor_tables(rng),
        **_slides(rng),
        **_generate_landing_tables(rng),
    }


class _RandomRowGenerator(random.Random):
    def rows(self, n_rows: int, key: str | None = None, **choices: list) -> list[dict]:
        """Generate random rows with sequential IDs in ``key``. Without a key, add duplicates."""
        rows = [
            {name: self.choice(values) for name, values in choices.items()}
            for _ in range(n_rows)
        ]
        if key is None:
            return rows + self.sample(rows, n_rows // 10)
        return [{**row, key: row_id} for row_id, row in enumerate(rows, 1)]


def _generate_warehouse_tables(rng: _RandomRowGenerator) -> dict[str, list[dict]]:
    export_names = [
        *[
            f"edc_ZT30100_subj_status_{day}_1.csv"
            for day in ("20220101", "20220401", "20230101")
        ],
        "edc_ZT30137_subj_status_20220701_ZT30100.csv",
        "edc_ZT30137_subj_status_20221340.csv",
        "zt30100",
    ]
    join_keys = {"source_file_rec_id": [1, 2, 3], "origin_rec_id": list(range(20))}
    statuses = ["Completed", "Consent Withdrawn", "Ongoing", "ongoing", None]
    return {
        "studies": [
            {"study_rec_id": rec_id, "study_id": study}
            for rec_id, study in enumerate([*STUDIES, "ZT301", "EMPTY"], 1)
        ],
        "subjects": rng.rows(
            40,
            "patient_rec_id",
            study_rec_id=[1, 1, 1, 2, 3, 4, 99, None],
            screening_number=[*SUBJECTS, None],
            patient_number=["1", "50", "51", "52", "53", None, None, None],
            arm_name=["A", "B", None],
            dob=[date(1931, 5, 4), date(1969, 12, 31), None],
            site_number=["01", "02", None],
            site_name=[
                'St. "Mary", \\north\\',
                "two\r\nlines\n",
                " padded ",
                "#1",
                "\r",
                *MISSING_VALUES,
            ],
            site_country=["FR", "", None],
        ),
        "visits": rng.rows(
            120,
            "visit_id",
            patient_rec_id=[1] * 20 + list(range(8, 45)),
            visit_name=[*VISITS, "", None],
            visit_date=[
                None,
                *[date(2023, 5, 28) + timedelta(6 * step) for step in range(12)],
            ],
        ),
        "source_subjects": rng.rows(
            60,
            **join_keys,
            source_file_name=export_names,
            screening_number=[*SUBJECTS[:6], "404", None],
        ),
        "source_attributes": [
            *rng.rows(
                60,
                **join_keys,
                attribute_name=["SUBJECT_STATUS"],
                attribute_value=statuses,
            ),
            *rng.rows(
                120,
                **join_keys,
                attribute_name=[
                    "CONSENT_DATE",
                    "WEIGHT_KG",
                    "END_REASON",
                    "subject_status",
                ],
                attribute_value=[
                    "70",
                    "70.5",
                    "1e3",
                    "-1",
                    "7.",
                    None,
                    *DATE_STRINGS[8:],
                ],
            ),
        ],
    }


def _generate_vendor_tables(rng: _RandomRowGenerator) -> dict[str, list[dict]]:
    # Two files tie on modification time, and one path appears with two different timestamps.
    files = [
        ("in/a_20240301.csv", TIMESTAMPS[0]),
        ("in/c_20230230.csv", TIMESTAMPS[2]),
        *[("in/b.csv", TIMESTAMPS[-1])] * 2,
        *[("in/c_20230230.csv", TIMESTAMPS[-1])] * 4,
    ]

    def add_file_metadata(rows: list[dict]) -> list[dict]:
        for row in rows:
            candidate_files = files[:2] if row["study_id"] == "ZT30137" else files
            row["file_path"], row["file_modified"] = rng.choice(candidate_files)
        return rows

    dates = [*DATE_STRINGS, *MISSING_VALUES[:3]]
    subjects = [*SUBJECTS, "404", *MISSING_VALUES[:3]]
    barcodes = [f"6{kit}0{tube}" for kit in "0125" for tube in "123"] + [
        "601",
        "66001",
        "6001.0",
    ]
    barcodes += [f"A{i}" for i in range(60)]
    marker_levels = [
        0.0,
        1.0,
        1.88,
        25.0,
        300.5,
        -2.0,
        None,
        None,
        float("nan"),
        float("inf"),
    ]
    return {
        "lab_containers": add_file_metadata(
            rng.rows(
                500,
                study_id=STUDIES,
                patient_id=["50.0", "60", *MISSING_VALUES * 12],
                screening_number=subjects,
                accession_number=[
                    "60",
                    "60.00",
                    *map(str, range(61, 75)),
                    "10.05",
                    "NA",
                ],
                container_number=["1", "1.0", "2", "3", "12", "123", ""],
                visit_code=["SCR", "*SCR*", "N*A", "*", None],
                visit_description=["SCREENING*", *VISITS[3:], *MISSING_VALUES[:2]],
                visit_time=dates,
                collection_date=dates,
                receipt_date=dates,
                specimen_class=[
                    *[f"SM{code:02}/X" for code in range(1, 17)],
                    "sm02",
                    "SM1",
                    "",
                ],
                specimen_status=["Rejected", "Shipped", "In Storage", "NA"],
                shipped_to=["Central Biorepository"] * 3 + ["Elsewhere", ""],
                shipped_time=dates,
            )
        ),
        "repo_samples": add_file_metadata(
            rng.rows(
                400,
                study_id=STUDIES,
                visit_name=[*VISITS, None],
                enrollment_number=["51.0", "61", *MISSING_VALUES * 12],
                screening_number=subjects + MISSING_VALUES * 2,
                barcode=[*barcodes, "", "NA"],
                parent_barcode=[*barcodes, "nowhere", *MISSING_VALUES * 6],
                sample_type=["Nasal Swab"] * 6
                + ["Serum"] * 3
                + ["Blood", "Saliva", ""],
                sample_status=["Available", "Available", "Consumed", None],
                received_date=dates,
                storage_location=["F1/R1", "F1", "/R2", "", None],
            )
        ),
        "assay_results": rng.rows(
            200,
            study_id=[*STUDIES, None],
            sample_id=["T1", "T2", None],
            screening_id=[*SUBJECTS[:5], None],
            visit_code=["SCR", "W4", "scr", None],
            cd3=marker_levels,
            cd8=marker_levels,
            pdl1=["POS", "<0.5", *MISSING_VALUES],
        ),
    }


def _slides(rng: _RandomRowGenerator) -> dict[str, list[dict]]:
    file_names = [
        "a.svs",
        "b.c.ndpi",
        "d.SVS",
        ".svs",
        "e",
        "f.tiff",
        "g..bif",
        "é h.tif",
    ]
    folders = [
        "tox_scan_lib/2021/r1/",
        "tox_scan_lib/2021/r1/x y/",
        "tox_scan_library/",
        "other/",
    ]
    paths = [
        folder + name
        for folder in [*folders, "tox_scan_lib//q/"]
        for name in file_names
    ]
    headers = [
        make_tiff_header("v1|AppMag = 40|MPP = 0.25"),
        make_tiff_header(
            "v1|PreviewAppMag = 1| AppMag=2.5 |AppMag = 20", ">", text_first=True
        ),
        make_tiff_header("AppMag=20")[:-1],
        make_tiff_header("AppMag=20")[:-2],
        *[make_tiff_header(text) for text in ("v1|appmag = 40", "x=1", None)],
        *[
            make_tiff_header("AppMag=20")[:20],
            b"II*\0\xff\xff\xff\xff",
            b"II*\0",
            b"junk",
            b"",
            None,
        ],
    ]
    barcodes = (
        ["HOT"] * 25 + [f"B{i}" for i in range(50)] + ["b1", "", "é", "\U0001f600"]
    )
    spreadsheet_dates = [
        "44562",
        "44562.0",
        "45321.000001",
        "1/1/2022",
        "2023-07-01",
        "",
        "#VALUE!",
    ]
    blank_columns = """file_path slide_type block_id request_id dose_group animal species treatment dosage
        tissue_type_name study_label file_extension viewer_url""".split()
    listed_paths = [
        IMAGE_MOUNT + path for path in [*paths[3:], "/lead.svs", "top.svs"]
    ] + ["/x/a.svs"]
    delays = [
        timedelta(0),
        timedelta(hours=24),
        timedelta(hours=24, seconds=1),
        timedelta(0, 9.9),
    ]
    return {
        "slides": rng.rows(
            250,
            "slide_id",
            file_path=[*paths, "tox_scan_lib", None],
            barcode=[*barcodes, None],
            slide_type=["HE", "he", None],
            request_id=["21-1-(1)", "21-1-(2)-(3)", "21-2", "-(", None],
            animal=["1", "2", "3", "4", None],
            tissue_type_name=["Liver", "Liver", "Lung", None],
            scan_date=[*TIMESTAMPS, None],
        ),
        "slide_files": [
            {
                "file_path": path,
                "size_bytes": rng.choice([0, 5, 5, 5, 9_000_000_000]),
                "modified_at": rng.choice(TIMESTAMPS) + rng.choice(delays),
                "head_bytes": headers[i % len(headers)],
            }
            for i, path in enumerate(listed_paths)
        ],
        "slide_inventory": rng.rows(
            80,
            "sheet_row",
            barcode=barcodes,
            pathologist=["", "NA", "Dr. A", "Dr. B"],
            scan_date=[*spreadsheet_dates, "123456", "0", "44269.104167"],
            size_bytes=["5", "", "1.2E9", "9" * 18, "9" * 19],
            max_magnification=["40x", "Null"],
            **dict.fromkeys(blank_columns, [""]),
        ),
    }


def _generate_landing_tables(rng: _RandomRowGenerator) -> dict[str, list[dict]]:
    cell_values = [
        "1.0",
        "1",
        "-2.5",
        "ZT30100",
        "ZT30100",
        "a,b",
        '1/8"',
        "x\r\ny",
        "",
        "NA",
        " ",
        "😀",
    ]
    cell_values += DATE_STRINGS[9:16]

    def generate_snapshot_csv(dataset: str) -> str | None:
        labels = rng.choices(COLUMN_LABELS, k=rng.choice([1, 2, 10, 12]))
        if dataset.endswith("BIOPSY"):
            labels = rng.sample(BIOPSY_LABELS + ["bx_ref"], rng.choice([11, 12, 12]))
        elif dataset.startswith("feeds"):
            labels = rng.sample(
                ["subject", "date", "reading", "date"], rng.choice([2, 3, 4, 4])
            )
        widths = [
            len(labels) + rng.choice([0] * 8 + [-1, 1]) for _ in range(rng.randrange(9))
        ]
        typical_values = {"study_id": STUDIES * 5, "date": DATE_STRINGS}
        records = [
            [
                rng.choice(cell_values + typical_values.get(label, []))
                for label in [*labels, ""][:width]
            ]
            for width in widths
        ]
        text = to_csv_text(
            [labels, *records, *records[:1]], rng.choice(["\n", "\r\n", "\n\n"])
        )
        return rng.choice(
            [text] * 6 + ["\ufeff" + text, "\r\n" + text, text.rstrip("\r\n"), "", None]
        )

    def generate_rules_json() -> str | None:
        field_choices = {
            "op": ["rename", 7],
            "oldColumnName": [*COLUMN_LABELS, None],
            "newColumnName": [*RENAME_TARGETS, []],
        }
        rules = [
            {**rule, "scope": {"op": "x"}} for rule in rng.rows(20, **field_choices)
        ] + [{}]
        text = json.dumps(rules, indent=rng.choice([None, 1]))
        malformed = [
            text[:-5],
            text + " x",
            json.dumps(rules[0]),
            json.dumps([*rules, None]),
            "[1]",
        ]
        return rng.choice([text] * 12 + [*malformed, "[]", "", None])

    datasets = [
        f"landing/S{i}_{kind}"
        for i in range(3)
        for kind in ("H_Inv", "m_INVENTORY", "h_res", "H_Res_Invalid", "BIOPSY")
    ] + [f"feeds/Feed {i}+é" for i in range(10)]
    stems = ["cytokine", "cytokine", "dosing", "Dosing", "idmap_v2"]
    text_by_path = {
        "status/flow.done": "",
        "top.csv": "a",
        "landing/loose.csv": "a",
        "landing/bare/x/y.csv": "a",
    }
    for dataset in datasets:
        for _ in range(rng.choice([1, 2, 5])):
            day = rng.choice(["20230101", "20231202", "20231340", "20240101", "final"])
            text_by_path[f"{dataset}/{rng.choice(stems)}_{day}.csv"] = (
                generate_snapshot_csv(dataset)
            )
        duplicate_name = rng.choice(["z.csv", "z.CSV", "_hold/z.csv", ".keep"])
        text_by_path[f"{dataset}/{duplicate_name}"] = [*text_by_path.values()][-1]
        for name in rng.sample(
            ["rules.json", "more.json", "old/rules.json"], rng.randrange(4)
        ):
            text_by_path[f"{dataset}/{name}"] = generate_rules_json()
    files = [
        {"file_path": path, "modified_at": rng.choice(TIMESTAMPS), "file_text": text}
        for path, text in text_by_path.items()
    ]
    files[0]["modified_at"] = TIMESTAMPS[-1]
    return {"landing_files": files}
