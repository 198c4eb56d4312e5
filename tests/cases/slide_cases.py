"""Test cases for the slide jobs. The image bytes are synthetic."""

from datetime import datetime

from tests.cases import Case, jan_timestamp, with_row_numbers, rows
from tests.hostile import make_tiff_header

MOUNT = "/mnt/imaging/share/whole_slide/"
A, B, C, D = (f"tox_scan_lib/{name}" for name in ("a.svs", "b.svs", "c.bif", "d.txt"))


def scans(columns: str, *values: tuple, **defaults: object) -> dict[str, list[dict]]:
    """Build the slides table, with ids assigned in registration order.

    Each tuple starts with the barcode. The file path defaults to a file in the scan library.
    """
    table = rows(f"barcode {columns}", *values, **{"file_path": A, **defaults})
    return {"slides": with_row_numbers("slide_id", table)}


def share(columns: str, *values: tuple) -> dict[str, list[dict]]:
    """Build the slide files table. Each tuple starts with the mount-relative path and the size."""
    mounted_files = [(MOUNT + path, *rest) for path, *rest in values]
    return {"slide_files": rows(f"file_path size_bytes {columns}", *mounted_files)}


def sheet(columns: str, *values: tuple, **defaults: object) -> dict[str, list[dict]]:
    """Build the inventory sheet. Each tuple starts with the barcode and the scan date string."""
    table = rows(f"barcode scan_date {columns}", *values, **defaults)
    return {"slide_inventory": with_row_numbers("sheet_row", table)}


CASES = {
    "latest_slides": Case(
        scans(
            "scan_date file_path request_id",
            ("x", jan_timestamp(9), A, None),
            ("x", jan_timestamp(1), "tox_scan_lib/v/w/y/z.tiff", "21-0040-(1)"),
            ("x", jan_timestamp(2), "elsewhere/a.svs", None),
            ("y", None, A, "none"),
        ),
        [
            (4, "[]", ".svs", "https://viewer.example/%2Ftox_scan_lib/a.svs", 1),
            (2, "[21-0040]", ".tiff", "https://viewer.example/w%2Fy/z.tiff", 2),
        ],
        "slide_id study_label file_extension viewer_url row_position",
    ),
    "recent_scans": Case(
        scans(
            "scan_date",
            ("x", jan_timestamp(31)),
            ("x", jan_timestamp(29)),
            ("y", jan_timestamp(30)),
            ("z", None),
        ),
        [("y", 3, jan_timestamp(30), A)],
    ),
    "slide_rescan_history": Case(
        scans(
            "scan_date",
            ("x", jan_timestamp(1, 1)),
            ("x", jan_timestamp(1)),
            ("x", None),
            ("y", jan_timestamp(1)),
        ),
        [
            (3, "x", None, 1, None, False, True),
            (2, "x", jan_timestamp(1), 2, None, False, False),
            (1, "x", jan_timestamp(1, 1), 3, 3600, True, False),
        ],
    ),
    "slide_tissue_gaps": Case(
        scans(
            "animal tissue_type_name",
            *[
                ("v", "1", "liver"),
                ("w", "2", "liver"),
                ("x", "3", "liver"),
                ("x", "3", "lung"),
            ],
            request_id="r",
        ),
        [("r", "3", "liver", 3, 2)],
    ),
    "slide_file_catalog": Case(
        share(
            "modified_at",
            ("x/b.c.svs", 5, jan_timestamp(2, 3, 4, 5, 999)),
            (".keep", 0, jan_timestamp(1)),
        ),
        [
            ("x/b.c.svs", "b.c.svs", ".svs", "b", "2024-01-02 03:04:05", True),
            (".keep", ".keep", "", "", "2024-01-01 00:00:00", False),
        ],
        "relative_path file_name extension stem modified_text is_image",
    ),
    "slide_folder_sizes": Case(
        share(
            "modified_at",
            ("x/y/a.svs", 1, jan_timestamp(1)),
            ("x/b", 2, jan_timestamp(3)),
            ("c", 4, jan_timestamp(2)),
        ),
        [
            ("", 0, 3, 1, 7, jan_timestamp(3)),
            ("x", 1, 2, 1, 3, jan_timestamp(3)),
            ("x/y", 2, 1, 1, 1, jan_timestamp(1)),
        ],
    ),
    "slide_duplicate_files": Case(
        share(
            "modified_at head_bytes",
            *[(A, 5, jan_timestamp(2), b"x"), (B, 5, jan_timestamp(1), b"x")],
            *[(C, 6, jan_timestamp(1), b"x"), (D, 5, jan_timestamp(1), b"x")],
        ),
        [(MOUNT + A, MOUNT + B, 5, 2)],
    ),
    "slide_file_audit": Case(
        scans(
            "file_path", *[(None, path) for path in (A, B, D, "gone.svs", "gone.svs")]
        )
        | share("", (A, 5), (B, 0), (C, 5), (D, 5), ("notes.txt", 5)),
        [
            (B, "empty_file", 1, 2, 0),
            (C, "unregistered", 0, None, 5),
            (D, "not_an_image", 1, 3, 5),
            ("gone.svs", "file_absent", 2, 5, None),
        ],
    ),
    "slide_storage_summary": Case(
        scans("file_path", ("x", A), ("x", B), ("x", B), ("y", C), request_id="r-(1)")
        | share("", (A, 1), (B, 2), (C, 4)),
        [
            ("[r]", ".svs", 2, 3, 1, 1),
            ("[r]", ".bif", 1, 4, 0, 0),
            ("[r]", None, 3, 7, 1, 1),
        ],
    ),
    "slide_magnification": Case(
        share(
            "head_bytes",
            (
                A,
                1,
                make_tiff_header("v|PreviewAppMag = 1| AppMag = 2.5 |AppMag = 9", ">"),
            ),
            (B, 1, make_tiff_header(None)),
            (C, 1, make_tiff_header("AppMag = 40")[:-3]),
        ),
        [("2.5x", "found"), ("Null", "absent"), ("Null", "unreadable")],
        "max_magnification outcome",
    ),
    "inventory_sheet_import": Case(
        sheet(
            "size_bytes",
            ("x", "45292.25", "12"),
            ("y", "1/2/2024", "1.2E+9"),
            ("", "?", ""),
        ),
        [(1, jan_timestamp(1, 6), 12), (2, jan_timestamp(2), None), (3, None, None)],
        "sheet_row scan_date size_bytes",
    ),
    "inventory_row_numbers": Case(
        sheet(
            "",
            ("x", ""),
            ("x", "45292"),
            ("", "1/9/2024"),
            ("x", "1/1/2024"),
            ("x", "45293"),
        ),
        [(3, 0, 1), (5, 1, 1), (2, 2, 2), (4, 3, 3), (1, 4, 4)],
        "sheet_row row_index barcode_rank",
    ),
    "unseen_scans": Case(
        scans(
            "scan_date file_path",
            ("w", None, A),
            ("x", jan_timestamp(1), A),
            ("y", jan_timestamp(2), A),
        )
        | sheet("", ("w", ""), ("x", "45292"), ("y", "45292"))
        | share("", (A, 1)),
        [("y", 3, jan_timestamp(2), True, True)],
    ),
    "slide_inventory_refresh": Case(
        scans(
            "scan_date file_path",
            ("x", jan_timestamp(2), A),
            ("y", jan_timestamp(2), A),
            ("z", jan_timestamp(2), B),
        )
        | sheet("max_magnification", ("x", "1/1/2024", "old"), ("y", "1/3/2024", "old"))
        | share("head_bytes", (A, 7, make_tiff_header("AppMag=20"))),
        [("x", jan_timestamp(2), 7, "20x"), ("y", jan_timestamp(3), None, "old")],
        "barcode scan_date size_bytes max_magnification",
    ),
    "slide_inventory_audit": Case(
        scans("scan_date species", ("x", jan_timestamp(1, 6, 0, 0, 500), "rat"))
        | share("head_bytes", (A, 7, b"garbled"))
        | sheet(
            "species size_bytes max_magnification",
            ("x", "45292.25", "rat", "007", "Null"),
            ("x", "45292", "", "7.0", "20x"),
            ("gone", "", "", "", ""),
            animal="",
            file_path=A,
            file_extension=".svs",
            study_label="[]",
            viewer_url="https://viewer.example/%2F" + A,
        ),
        [
            (2, "scan_date", "x", "45292", "2024-01-01 06:00:00"),
            (2, "species", "x", "", "rat"),
            (2, "size_bytes", "x", "7.0", "7"),
            (2, "max_magnification", "x", "20x", "Null"),
            (3, "barcode", "gone", "gone", None),
        ],
    ),
    "slide_inventory_versions": Case(
        scans(
            "scan_date",
            *[("x", datetime(year, 6, 1)) for year in (2021, 2022)],
            *[("y", datetime(year, 1, 1)) for year in (2023, 2022)],
        ),
        [
            *[(1, 1, "added"), (2, 2, "replaced"), (3, 2, "kept"), (4, 2, "kept")],
            *[(2, 4, "added"), (3, 4, "kept"), (4, 4, "kept")],
        ],
        "version_number slide_id change_kind",
    ),
}
