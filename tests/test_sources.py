"""Tests for reading from real file, directory and database sources."""

import os
import re
from datetime import date, datetime
from unittest import mock

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.errors import PySparkException

from tests.hostile import to_csv_text, generate_fuzz_tables
from tests.support import (
    assert_matches_sql,
    to_multiset,
    get_physical_plan,
    collect_multiset,
    get_sample_tables_dir,
    get_reference_sql,
    write_file,
    write_tables,
)
from trialweave.cli import BATCH_JOBS
from trialweave.operators import joins
from trialweave.operators.columns import MissingColumnsError
from trialweave.plans.lab.jobs import lab_container_load, specimen_class_decode
from trialweave.plans.landing.extracts import BIOPSY_LABELS
from trialweave.plans.landing.jobs import biopsy_extract
from trialweave.plans.specimens.jobs import sample_list_load
from trialweave.sources import csv_files, filesystem
from trialweave.sources.csv_files import read_records
from trialweave.sources.filesystem import crawl, flat_map_files
from trialweave.sources.vendor_files import LAB_LAYOUT, SAMPLE_LAYOUT

OLD = datetime(2021, 3, 14, 2, 30)
NEW = datetime(2024, 2, 1, 6, 0, 0, 250_000)


def make_vendor_csv(labels, *rows):
    return to_csv_text(
        [labels, *[[row.get(label, "") for label in labels] for row in rows]], "\r\n"
    )


@pytest.mark.parametrize("paths_per_visit", [3, 500])
def test_crawl_finds_every_file_once(spark, tmp_path, paths_per_visit):
    names = [
        "top",
        "_SUCCESS",
        ".git/_x/.keep",
        "a b/é%20+[1].csv",
        *[f"big/{n}" for n in range(20)],
    ]
    for size, name in enumerate(names):
        write_file(tmp_path / "one" / name, "x" * size, OLD)
    write_file(tmp_path / "two" / "top", "", NEW)
    (tmp_path / "one" / "empty folder").mkdir()
    os.symlink(tmp_path / "one", tmp_path / "one" / "loop")
    os.symlink(tmp_path / "gone", tmp_path / "one" / "dangling")
    path_root = f"{tmp_path}/one"
    uri_root = f"file://{tmp_path}/two"

    files_df = crawl(
        spark, [path_root, path_root + "/", uri_root], paths_per_visit=paths_per_visit
    )
    expected = [(path_root, name, size, OLD) for size, name in enumerate(names)] + [
        (uri_root, "top", 0, NEW)
    ]
    assert collect_multiset(files_df.drop("location")) == to_multiset(expected)


def test_lists_and_reads_object_store_uri(spark, tmp_path, monkeypatch):
    def init_with_fake_bucket(storage):
        storage._stores = {"s3://bucket/": (fs.LocalFileSystem(), str(tmp_path))}

    # The module's classes are serialized by value, so the patch also applies on the executors.
    monkeypatch.setattr(filesystem._Storage, "__init__", init_with_fake_bucket)
    write_file(tmp_path / "zone" / "a b" / ".c.csv", "x,y\n1,2", NEW)
    records_df = read_records(crawl(spark, "s3a://bucket/zone"), "location", "record")
    assert collect_multiset(
        records_df, "file_path", "size_bytes", "modified_at", "record.cells"
    ) == to_multiset([("a b/.c.csv", 7, NEW, ["1", "2"])])


def test_object_store_listing_makes_no_per_file_requests(tmp_path):
    names = {
        f"{folder}/{number}" for folder in ("a", "a/b", "c") for number in range(200)
    }
    for name in names:
        write_file(tmp_path / "zone" / name, "xy", NEW)
    mock_fs = mock.Mock(wraps=fs.LocalFileSystem())
    storage = filesystem._Storage()
    storage._stores["s3://bucket/"] = mock_fs, str(tmp_path)

    files = list(
        filesystem._walk_files(
            storage, "s3://bucket/zone", "", None, 10, missing_ok=False
        )
    )
    assert to_multiset(file[:2] for file in files) == to_multiset(
        (name, 2) for name in names
    )
    assert mock_fs.get_file_info.call_count == 1 + 4


def test_crawl_raises_on_missing_root(spark, tmp_path):
    with pytest.raises(PySparkException, match="There is no folder"):
        crawl(spark, f"{tmp_path}/unmounted")


@pytest.fixture(scope="module")
def landing_root(tmp_path_factory):
    """Write the fuzzed landing zone to disk. Null file text is written as invalid UTF-8."""
    root = tmp_path_factory.mktemp("zone")
    for file in generate_fuzz_tables(seed=1)["landing_files"]:
        content = b"\xff" if file["file_text"] is None else file["file_text"]
        write_file(root / file["file_path"], content, file["modified_at"])
    return str(root)


@pytest.mark.parametrize(
    "name",
    [
        "csv_header_labels",
        "header_column_counts",
        "rule_file_problems",
        "landing_conformance",
        "landing_column_profile",
        "assay_files_unpivot",
        "harmonized_inventory",
        "input_manifests",
        "superseded_snapshot_loss",
    ],
)
def test_crawled_landing_zone_matches_table_results(spark, hostile, landing_root, name):
    result_df = BATCH_JOBS[name](spark, "unused", root=landing_root)
    assert_matches_sql(result_df, get_reference_sql(name), hostile)


def test_reports_files_with_decoding_errors(spark, tmp_path, caplog):
    # The encoding errors are synthetic: one Latin-1 character, and one UTF-16 file.
    csv_text = ",".join(BIOPSY_LABELS.values()) + "\nST1,1\nST1,Zoë\nST1,3"
    write_file(
        tmp_path / "zone" / "r" / "A_BIOPSY" / "a.csv", csv_text.encode("latin-1")
    )
    write_file(
        tmp_path / "zone" / "r" / "B_BIOPSY" / "b.csv", csv_text.encode("utf-16")
    )
    tables = write_tables(tmp_path / "in", studies=[{"study_id": "ST1"}])

    extract_df = biopsy_extract(
        spark, tables, root=f"{tmp_path}/zone", output=f"{tmp_path}/rejected"
    )
    assert collect_multiset(extract_df, "enrollment_id") == to_multiset(
        zip(["1", "Zo\ufffd", "3"])
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected")
    assert collect_multiset(rejected_df, "file_path") == to_multiset(
        [("r/B_BIOPSY/b.csv",)]
    )
    report_paths = re.findall(
        r"unreadable files. They are listed in (\S+)", caplog.text
    )
    reported_errors = {
        row[:2] for path in report_paths for row in spark.read.parquet(path).collect()
    }
    assert reported_errors == {
        ("r/A_BIOPSY/a.csv", "not_utf8"),
        ("r/B_BIOPSY/b.csv", "not_utf8"),
    }


def test_missing_and_forbidden_files_set_read_error_and_large_files_are_streamed(
    spark, tmp_path, monkeypatch
):
    def raise_permission_error(file):
        raise PermissionError

    write_file(tmp_path / "big.csv", "a,b\n" + "1,2\n" * 25_000)
    monkeypatch.setattr(csv_files, "PIECE_BYTES", 60_000)
    listing = [(f"{tmp_path}/{name}", 100_004) for name in ("big.csv", "gone")]
    files_df = spark.createDataFrame(listing, "path string, size_bytes long")
    failed_df = flat_map_files(
        files_df, "path", pa.field("text", pa.string()), raise_permission_error
    )
    assert collect_multiset(failed_df, "read_error") == to_multiset(
        [("forbidden",), ("gone",)]
    )
    records = collect_multiset(
        read_records(files_df, "path", "record"), "record.cells", "read_error"
    )
    assert records == {(("1", "2"), None): 25_000, (None, "gone"): 1}


def test_lab_load_reads_latest_file_per_folder_and_maps_columns_by_label(
    spark, tmp_path
):
    label_to_column = {f"Lab {name}": name for name in LAB_LAYOUT.columns}
    labels = list(label_to_column)
    row_a = {
        "Lab accession_number": "650.0",
        "Lab container_number": "3",
        "Lab visit_description": '*A "b",\nc',
    }
    row_b = {
        "Lab accession_number": "651",
        "Lab container_number": "NA",
        "Lab receipt_date": "1/6/2020",
    }
    folders = {"A": tmp_path / "a [1]+%20", "B": tmp_path / "b"}
    write_file(folders["A"] / "lab_20990101.csv", "not even,a lab file", OLD)
    write_file(
        folders["A"] / "lab_20201110.csv",
        "\ufeff" + make_vendor_csv(labels, row_a, row_a),
        NEW,
    )
    write_file(folders["A"] / "archive" / "z.csv", "", NEW)
    write_file(
        folders["B"] / "lab.csv",
        make_vendor_csv(["Extra", *labels[::-1], "Extra"], row_b),
        OLD,
    )

    paths = {study: str(folder) for study, folder in folders.items()}
    loaded_df = lab_container_load(
        spark, "unused", folders=paths, labels=label_to_column
    )
    columns = [
        "study_id",
        "specimen_id",
        "visit_description",
        "receipt_date",
        "file_name",
        "file_date",
    ]
    assert collect_multiset(loaded_df, *columns) == {
        ("A", "65003", 'A "b",\nc', None, "lab_20201110.csv", date(2020, 11, 10)): 2,
        ("B", None, None, date(2020, 1, 6), "lab.csv", None): 1,
    }


def test_sample_columns_are_renamed_simultaneously(spark, tmp_path):
    row = {"barcode": "was parent", "parent_barcode": "7.0", "screening_number": "7.0"}
    write_file(tmp_path / "list.csv", make_vendor_csv(list(SAMPLE_LAYOUT.columns), row))
    swapped_labels = {"barcode": "parent_barcode", "parent_barcode": "barcode"}
    loaded_df = sample_list_load(
        spark, "unused", folders={"A": str(tmp_path)}, labels=swapped_labels
    )
    assert collect_multiset(loaded_df, *row) == to_multiset(
        [("7.0", "was parent", "7")]
    )


def test_sample_load_raises_on_missing_csv_or_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no CSV file"):
        sample_list_load(spark, "unused", folders={"A": str(tmp_path)})
    write_file(tmp_path / "list.csv", make_vendor_csv(list(SAMPLE_LAYOUT.columns)[:-1]))
    with pytest.raises(MissingColumnsError, match="list.csv .* storage_location"):
        sample_list_load(spark, "unused", folders={"A": str(tmp_path)})


def test_current_rows_use_pushdown_and_column_pruning_without_shuffle(spark):
    plan = get_physical_plan(
        specimen_class_decode(spark, get_sample_tables_dir("sf0.01"))
    )
    assert "PushedFilters: [In(file_path" in plan
    assert "hashpartitioning" not in plan and "shipped_time" not in plan


def test_results_are_unchanged_above_broadcast_file_limit(spark, hostile, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_FILES", 1)
    assert_matches_sql(
        lab_container_load(spark, hostile),
        get_reference_sql("lab_container_load"),
        hostile,
    )
