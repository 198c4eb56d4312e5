"""Tests for slide inventory updates and image header parsing. All image bytes are synthetic."""

import sqlite3
import struct
from contextlib import closing
from datetime import date, datetime

import pytest

from tests.hostile import to_csv_text, make_tiff_header
from tests.support import (
    assert_matches_sql,
    to_multiset,
    collect_multiset,
    write_file,
    write_tables,
)
from trialweave.plans.slides import jobs, sql
from trialweave.plans.slides.inventory import INVENTORY_COLUMNS, SlideInventory

FEBRUARY = datetime(2020, 2, 1)


def test_refresh_ingests_new_scans_from_file_share(spark, tmp_path, caplog):
    stored_dates = {
        "same": "43846",
        "rescanned": "2020-01-10",
        "newer": "3/1/2020",
        "gone": "2020-01-05",
    }
    headers = {
        "same": b"would be reported if it were opened",
        "rescanned": make_tiff_header("v1|AppMag = 40") + bytes(200_000),
        "newer": make_tiff_header("v1|AppMag = 10"),
        "silent": make_tiff_header("v1"),
        "corrupt": b"II*\0",
    }
    scan_dates = dict.fromkeys([*headers, "fileless"], FEBRUARY) | {
        "same": datetime(2020, 1, 16)
    }
    for barcode, header in headers.items():
        write_file(tmp_path / "share" / "lib" / f"{barcode}.svs", header)
    tables = write_tables(
        tmp_path / "in",
        slides=[
            {
                "slide_id": n,
                "barcode": barcode,
                "scan_date": scan_date,
                "file_path": f"lib/{barcode}.svs",
            }
            for n, (barcode, scan_date) in enumerate(scan_dates.items())
        ],
        slide_inventory=[
            {
                "sheet_row": n,
                "barcode": barcode,
                "scan_date": scan_date,
                "max_magnification": "old",
            }
            for n, (barcode, scan_date) in enumerate(stored_dates.items())
        ],
    )
    options = {
        "prefix": "lib",
        "mount": f"{tmp_path}/share",
        "crawl": True,
        "output": f"{tmp_path}/out",
    }

    first_df = jobs.slide_inventory_refresh(spark, tables, **options)
    assert collect_multiset(
        first_df, "barcode", "scan_date", "max_magnification"
    ) == to_multiset(
        [
            ("same", datetime(2020, 1, 16), "old"),
            ("rescanned", FEBRUARY, "40x"),
            ("newer", datetime(2020, 3, 1), "old"),
            ("gone", datetime(2020, 1, 5), "old"),
            ("silent", FEBRUARY, "Null"),
            ("corrupt", FEBRUARY, "Null"),
        ]
    )
    unreadable_df = SlideInventory(spark, options["output"]).unreadable_images()
    assert collect_multiset(unreadable_df, "barcode") == to_multiset([("corrupt",)])
    assert "unreadable" in caplog.text
    assert collect_multiset(
        jobs.slide_inventory_refresh(spark, tables, **options)
    ) == collect_multiset(first_df)


def test_sheet_import_numbers_rows_in_file_order_and_rejects_reimport(spark, tmp_path):
    rows = [
        {"barcode": "z", "scan_date": "43846.5"},
        {"barcode": "NA"},
        {"scan_date": "soon"},
    ]
    records = [[row.get(name, "") for name in INVENTORY_COLUMNS] for row in rows]
    write_file(
        tmp_path / "sheet.tsv",
        to_csv_text([INVENTORY_COLUMNS, *records]).replace(",", "\t"),
    )
    options = {
        "export": f"{tmp_path}/sheet.tsv",
        "delimiter": "\t",
        "output": f"{tmp_path}/out",
    }

    imported_df = jobs.inventory_sheet_import(spark, "unused", **options)
    assert collect_multiset(
        imported_df, "sheet_row", "barcode", "scan_date", "date_form"
    ) == to_multiset(
        [
            (1, "z", datetime(2020, 1, 16, 12), "serial"),
            (2, "NA", None, "blank"),
            (3, "", None, "unreadable"),
        ]
    )
    with pytest.raises(FileExistsError):
        jobs.inventory_sheet_import(spark, "unused", **options)


def test_inventory_versions_resume_after_partial_write(spark, hostile, tmp_path):
    jobs.slide_inventory_versions(
        spark, hostile, cutoffs=[date(2022, 1, 1)], output=str(tmp_path)
    )
    write_file(tmp_path / "version_number=2" / "part-0.parquet", b"cut off by the stop")
    resumed_df = jobs.slide_inventory_versions(spark, hostile, output=str(tmp_path))
    assert_matches_sql(resumed_df, sql.SLIDE_INVENTORY_VERSIONS, hostile)


def make_bigtiff_header(tag: int, field_type: int, text: str) -> bytes:
    data = text.encode() + b"\0"
    ifd = struct.pack("<QHHQQQ", 1, tag, field_type, len(data), 52, 0)
    return b"II" + struct.pack("<HHHQ", 43, 8, 0, 16) + ifd + data


def test_parses_scanner_properties_for_each_file_layout(spark, tmp_path):
    headers = {
        "a.svs": make_tiff_header("Library v1\r\n|AppMag = 40|MPP=0.25", ">"),
        "b.ndpi": b"II" + struct.pack("<HIHHHIfI", 42, 8, 1, 65421, 11, 1, 2.5, 0),
        "c.scn": make_bigtiff_header(270, 2, "<scn><objective>20</objective></scn>"),
        "d.bif": make_bigtiff_header(
            700, 1, '<iScan Magnification="10" ScanRes="0.5"/>'
        ),
        "e.vms": b"[Virtual Microscope Specimen]\r\nNoLayers=1\r\nSourceLens=20\r\n",
        "f.svslide": b"SQLite format 3\0",
        "g.tif": b"II+\0\x08\0\0\0" + b"\xff" * 7 + b"\x7f",
        "h.tiff": None,
    }
    files = [
        {"file_path": path, "head_bytes": header} for path, header in headers.items()
    ]
    tables = write_tables(tmp_path, slide_files=files)
    properties_df = jobs.slide_vendor_format_properties(spark, tables)
    assert set(collect_multiset(properties_df, "file_path", "layout")) == set(
        zip(
            headers,
            [
                "tiff",
                "tiff",
                "bigtiff",
                "bigtiff",
                "ini",
                "unknown",
                "unknown",
                "unknown",
            ],
        )
    )
    assert collect_multiset(
        properties_df.dropna(), "file_path", "standard_name", "value"
    ) == to_multiset(
        [
            ("a.svs", "width", "640"),
            ("a.svs", "objective_power", "40"),
            ("a.svs", "microns_per_pixel", "0.25"),
            ("b.ndpi", "objective_power", "2.5"),
            ("c.scn", "objective_power", "20"),
            ("d.bif", "objective_power", "10"),
            ("d.bif", "microns_per_pixel", "0.5"),
            ("e.vms", "objective_power", "20"),
        ]
    )
    assert ("NoLayers", "1") in collect_multiset(properties_df, "property", "value")

    magnification_df = jobs.slide_magnification(spark, tables, any_format=True)
    assert collect_multiset(
        magnification_df, "file_path", "max_magnification"
    ) == to_multiset(
        zip(headers, ["40x", "2.5x", "20x", "10x", "20x", "Null", "Null", "Null"])
    )


def test_reads_magnification_from_sidecar_files_and_sqlite_slides(spark, tmp_path):
    share = tmp_path / "share"
    preview = b"\xff\xd8\xff\xe0 a preview image"
    ini_template = (
        "\ufeff[GENERAL]\r\nSLIDE_NAME = x\r\nOBJECTIVE_MAGNIFICATION = {}\r\n"
    )
    for name in ("a.b", "lower", "alone"):
        write_file(share / "lib" / f"{name}.mrxs", preview)
    sidecars = {
        "a.b/Slidedat.ini": 20,
        "lower/slidedat.ini": 40,
        "stray/Slidedat.ini": 5,
    }
    for sidecar_path, magnification in sidecars.items():
        write_file(share / "lib" / sidecar_path, ini_template.format(magnification))
    write_file(share / "lib" / "cut.svslide", b"SQLite format 3\0")
    with closing(sqlite3.connect(share / "lib" / "d?1.svslide")) as connection:
        connection.execute(
            "CREATE TABLE SVHRScanDataXPO AS SELECT 10.0 NominalLensMagnification"
        )

    properties_df = jobs.slide_vendor_format_properties(
        spark, "unused", mount=str(share), crawl=True
    )
    expected_row = (
        f"{share}/lib/a.b.mrxs",
        f"{share}/lib/a.b/Slidedat.ini",
        "SLIDE_NAME",
        "x",
    )
    assert expected_row in collect_multiset(
        properties_df, "file_path", "source_path", "property", "value"
    )

    magnifications = {"a.b.mrxs": "20x", "lower.mrxs": "40x", "d?1.svslide": "10x"}
    magnifications |= {"alone.mrxs": "Null", "cut.svslide": "Null"}
    scans = [
        {"slide_id": n, "barcode": f, "file_path": f"lib/{f}"}
        for n, f in enumerate(magnifications)
    ]
    options = {"prefix": "lib", "mount": str(share), "crawl": True, "any_format": True}
    inventory_df = jobs.slide_inventory_refresh(
        spark, write_tables(tmp_path, slides=scans), **options
    )
    assert collect_multiset(
        inventory_df, "barcode", "max_magnification"
    ) == to_multiset(magnifications.items())


def test_finds_tiff_ifd_located_after_pixel_data(spark, tmp_path):
    pixel_bytes = 5_000_000
    header = make_tiff_header("v1|AppMag = 40", ">", text_first=True)
    (ifd_offset,) = struct.unpack_from(">I", header, 4)
    patched_prefix = (
        header[:4] + struct.pack(">I", ifd_offset + pixel_bytes) + header[8:ifd_offset]
    )
    write_file(
        tmp_path / "far.svs", patched_prefix + bytes(pixel_bytes) + header[ifd_offset:]
    )
    magnification_df = jobs.slide_magnification(
        spark, "unused", mount=str(tmp_path), crawl=True
    )
    assert collect_multiset(magnification_df, "max_magnification") == to_multiset(
        [("40x",)]
    )


def make_classic_tiff_header(
    byte_order: str, tags: dict[int, tuple[int, int, bytes]]
) -> bytes:
    """Build a classic TIFF header from a mapping of tag to (field type, count, value bytes)."""
    entries, data = b"", b""
    for tag, (field_type, count, value) in tags.items():
        offset = struct.pack(f"{byte_order}I", 14 + 12 * len(tags) + len(data))
        entries += struct.pack(
            f"{byte_order}HHI4s", tag, field_type, count, offset if value[4:] else value
        )
        data += value
    prefix = (b"II" if byte_order == "<" else b"MM") + struct.pack(
        f"{byte_order}HIH", 42, 8, len(tags)
    )
    return prefix + entries + bytes(4) + data


def run_on_table_and_files(spark, base_dir, job, headers, **options):
    """Assert that table and file inputs give the same rows; return them with base file names."""
    for name, header in headers.items():
        write_file(base_dir / "share" / name, header)
    files = [
        {"file_path": f"{base_dir}/share/{n}", "head_bytes": header}
        for n, header in headers.items()
    ]
    tables = write_tables(base_dir, slide_files=files)
    table_rows, crawled_rows = (
        collect_multiset(
            job(spark, tables, mount=f"{base_dir}/share", crawl=crawl, **options)
        )
        for crawl in (False, True)
    )
    assert table_rows == crawled_rows
    return {(path.rpartition("/")[2], *rest) for path, *rest in table_rows}


def test_decodes_arrays_of_each_numeric_tiff_type(spark, tmp_path):
    cases = {
        3: ("3H", [8, 8, 65535], "8 8 65535"),
        4: ("2I", [1, 2**32 - 1], "1 4294967295"),
        5: ("4I", [72, 1, 1, 3], "72/1 1/3"),
        6: ("2b", [-128, 127], "-128 127"),
        7: ("2B", [1, 255], "01 FF"),
        9: ("i", [-2], "-2"),
        10: ("2i", [-1, 2], "-1/2"),
        11: ("2f", [-2.5, 0], "-2.5 0.0"),
        12: ("d", [0.2527], "0.2527"),
        16: ("Q", [2**64 - 1], "18446744073709551615"),
    }
    headers = {}
    for name, byte_order in (("little.tif", "<"), ("big.tif", ">")):
        tags = {
            1000
            + field_type: (
                field_type,
                len(text.split()),
                struct.pack(byte_order + fmt, *numbers),
            )
            for field_type, (fmt, numbers, text) in cases.items()
        }
        headers[name] = make_classic_tiff_header(byte_order, tags)
    rows = run_on_table_and_files(
        spark, tmp_path, jobs.slide_vendor_format_properties, headers
    )
    expected = {
        (n, f"tiff.{1000 + field_type}", case[2])
        for n in headers
        for field_type, case in cases.items()
    }
    assert {(name, tag, value) for name, *_, tag, value, _ in rows} == expected


@pytest.mark.parametrize(("any_format", "other"), [(False, "Null"), (True, "20x")])
def test_large_headers_are_not_truncated(spark, tmp_path, any_format, other):
    comment = b"x" * 17_000_000
    description = b"v1|AppMag = 40"
    headers = {
        "long.svs": make_classic_tiff_header(
            "<", {269: (2, len(comment), comment), 270: (2, 15, description)}
        ),
        "long.vms": b"[Specimen]\n" + b"Layer=0123456789\n" * 5000 + b"SourceLens=20\n",
        "big.svs": make_bigtiff_header(270, 2, "v1|AppMag = 20"),
    }
    job = jobs.slide_magnification
    rows = run_on_table_and_files(spark, tmp_path, job, headers, any_format=any_format)
    assert {row[:2] for row in rows} == set(zip(headers, ["40x", other, other]))


@pytest.mark.parametrize("crawl", [False, True])
def test_corrupt_headers_do_not_fail_the_job(spark, tmp_path, crawl):
    valid_headers = [
        make_tiff_header("AppMag=40"),
        make_bigtiff_header(270, 2, "AppMag=40"),
    ]
    corrupt_headers = [
        header[:offset]
        + patch
        + header[offset + len(patch) : len(header) if patch else 0]
        for header in valid_headers
        for offset in range(len(header))
        for patch in (
            b"",
            b"\0",
            b"\xff",
            b"\xff\xff\xff\x7f",
            b"\xff" * 7 + b"\x7f",
            b"\xff" * 8,
        )
    ]
    files = [
        {"file_path": f"{n}.svs", "head_bytes": header}
        for n, header in enumerate(corrupt_headers)
    ]
    for file in files:
        write_file(tmp_path / "share" / file["file_path"], file["head_bytes"])
    tables = write_tables(tmp_path, slide_files=files)
    for job in (jobs.slide_magnification, jobs.slide_vendor_format_properties):
        result_df = job(spark, tables, mount=f"{tmp_path}/share", crawl=crawl)
        assert len({row.file_path for row in result_df.collect()}) == len(
            corrupt_headers
        )
