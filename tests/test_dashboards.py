"""Tests for the published dashboards, with hand-computed expected rows."""

import gzip
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.hostile import to_csv_text
from tests.support import (
    assert_matches_sql,
    to_multiset,
    list_data_files,
    collect_multiset,
    get_sample_tables_dir,
    write_file,
    write_tables,
)
from trialweave import workspace
from trialweave.operators import sizing
from trialweave.operators.columns import MissingColumnsError
from trialweave.plans.dashboard import jobs, sql
from trialweave.plans.landing.extracts import BIOPSY_LABELS
from trialweave.sinks import exports
from trialweave.sources.vendor_files import LAB_LAYOUT, SAMPLE_LAYOUT

FILE = {
    "study_id": "ST1",
    "file_path": "a/b_20240101.csv",
    "file_modified": datetime(2024, 1, 1),
}
STUDIES = [{"study_rec_id": number, "study_id": f"ST{number}"} for number in (1, 2, 3)]
LABELS = {name.upper(): name for name in (*LAB_LAYOUT.columns, *SAMPLE_LAYOUT.columns)}


def subject(record, number, **more):
    return {
        "patient_rec_id": record,
        "study_rec_id": 1,
        "screening_number": number,
        **more,
    }


def test_dashboard_preserves_unmatched_rows_without_false_matches(spark, tmp_path):
    containers = [
        {
            **FILE,
            "accession_number": "65",
            "container_number": container_number,
            "screening_number": number,
        }
        for container_number, number in (
            ("1", "1.0"),
            ("2", "1"),
            ("3", None),
            ("4", None),
        )
    ]
    samples = [
        {**FILE, "sample_type": "Blood", "barcode": barcode, "screening_number": number}
        for barcode, number in (("6501", "9"), ("6504", "1"), ("stray", "9"))
    ]
    tables = write_tables(
        tmp_path / "in",
        studies=STUDIES,
        subjects=[subject(1, "1"), subject(2, "2")],
        lab_containers=containers,
        repo_samples=samples,
    )
    dashboard_df = jobs.trial_dashboard(
        spark, tables, study_ids=["ST1"], output=f"{tmp_path}/out"
    )
    columns = ["clin_screening_number", "lab_specimen_id", "repo_l1_barcode"]
    expected = [
        (None, "6503", None),
        (None, None, "stray"),
        ("1", None, None),
        ("1", "6504", "6504"),
        ("1", "6502", None),
        ("1", "6501", "6501"),
        ("2", None, None),
    ]
    assert collect_multiset(dashboard_df, *columns) == to_multiset(expected)
    assert all(f"{tmp_path}/out" in file for file in dashboard_df.inputFiles())
    published_df = spark.read.csv(f"{tmp_path}/out/extract_study=st1", header=True)
    assert published_df.select(*columns).collect() == expected


def test_joins_all_subject_visits_to_each_export_and_site(spark, tmp_path):
    status_by_file = {
        "ST1".ljust(24, "_") + "20220401.csv": "On Treatment",
        "ST1".ljust(24, "_") + "20220701.csv": "Discontinued",
        "ST1_resent_without_a_date.csv": "On Treatment",
    }
    source_keys = [
        {"source_file_rec_id": file_id, "origin_rec_id": 1} for file_id in range(3)
    ]
    tables = write_tables(
        tmp_path,
        studies=STUDIES[:1],
        subjects=[
            subject(1, "exported", site_number=""),
            subject(2, "moved", site_number="900"),
            subject(3, "moved", site_number="100"),
        ],
        visits=[
            {"visit_id": record_id, "patient_rec_id": record_id, "visit_name": name}
            for record_id, name in enumerate(
                ["Week 4", "Screening", "Randomization Visit"], 1
            )
        ],
        source_subjects=[
            {**key, "source_file_name": name, "screening_number": "exported"}
            for key, name in zip(source_keys, status_by_file)
        ],
        source_attributes=[
            {**key, "attribute_name": "SUBJECT_STATUS", "attribute_value": status}
            for key, status in zip(source_keys, status_by_file.values())
        ],
    )
    yesterday = date(2024, 1, 31)
    columns = [
        "clin_site_number",
        "clin_subject_status",
        "clin_file_date",
        "clin_visit_name",
    ]
    assert collect_multiset(
        jobs.trial_dashboard(spark, tables), *columns
    ) == to_multiset(
        [
            ("", "On Treatment", date(2022, 4, 1), "Week 4"),
            ("", "Discontinued", date(2022, 7, 1), "Week 4"),
            ("", "On Treatment", yesterday, "Week 4"),
            ("900", "Randomized", yesterday, "Screening"),
            ("900", "Randomized", yesterday, "Randomization Visit"),
            ("100", "Randomized", yesterday, "Screening"),
            ("100", "Randomized", yesterday, "Randomization Visit"),
        ]
    )


def make_containers(*screening_numbers):
    return [
        {
            **FILE,
            "accession_number": f"{accession}",
            "container_number": "1",
            "screening_number": number,
        }
        for accession, number in enumerate(screening_numbers)
    ]


def test_rows_fan_out_after_last_shuffle_and_output_is_compressed(
    spark, tmp_path, monkeypatch
):
    def repartition_spy(df, *args):
        row_counts.append(df.count())
        return original_repartition(df, *args)

    row_counts = []
    original_repartition = exports.deal_in_order
    monkeypatch.setattr(exports, "deal_in_order", repartition_spy)
    tables = write_tables(
        tmp_path / "in",
        studies=STUDIES[:1],
        subjects=[
            subject(record_id, "1", site_number=f"{record_id}")
            for record_id in range(5)
        ],
        lab_containers=make_containers(*["1"] * 200),
    )
    dashboard_df = jobs.trial_dashboard(spark, tables, output=f"{tmp_path}/out")
    assert_matches_sql(dashboard_df, sql.TRIAL_DASHBOARD, tables)
    assert row_counts == [205]
    (compressed,) = (
        Path(file).read_bytes() for file in list_data_files(tmp_path / "out")
    )
    header, *lines = gzip.decompress(compressed).decode().splitlines()
    assert header.split(",") == dashboard_df.columns and len(lines) == 5 * 205


def test_preserves_subjects_with_float_formatted_null_or_duplicate_keys(
    spark, tmp_path
):
    screening_numbers = ["1", "1.0", "2.00", "3", None, *["many"] * 40]
    tables = write_tables(
        tmp_path / "in",
        studies=[*STUDIES, {"study_rec_id": 9}],
        subjects=[
            *map(subject, range(99), screening_numbers),
            subject(99, "3", study_rec_id=9),
        ],
        lab_containers=make_containers(
            "1", "2", "3.0", "many", "many", "unknown", None
        ),
    )
    dashboard_df = jobs.trial_dashboard(
        spark, tables, csv_compression="none", output=f"{tmp_path}/out"
    )
    assert_matches_sql(dashboard_df, sql.TRIAL_DASHBOARD, tables)
    assert all(file.endswith(".csv") for file in list_data_files(tmp_path / "out"))


@pytest.mark.usefixtures("as_at_scale")
@pytest.mark.parametrize(("spelling", "n_steps"), [("2", 1), ("2.0", 3)])
def test_join_row_count_is_computed_once_and_reused_for_sort_sizing(
    spark, tmp_path, monkeypatch, spelling, n_steps
):
    def store_spy(df, location):
        barcode_flags.append(sizing.has_input_column(df, "repo_l1_barcode"))
        return original_store(df, location)

    def sorting_tasks_stub(df, n_rows=None):
        row_counts.append(n_rows)
        return 3

    barcode_flags = []
    row_counts = []
    original_store = workspace.store
    monkeypatch.setattr(workspace, "store", store_spy)
    monkeypatch.setattr(exports, "sorting_tasks", sorting_tasks_stub)
    screening_numbers = ["1", "1", spelling, "unused", "", None, None]
    tables = write_tables(
        tmp_path,
        studies=[*STUDIES, {"study_rec_id": 9}],
        subjects=[
            *map(subject, range(99), screening_numbers),
            subject(99, "1", study_rec_id=9),
        ],
        lab_containers=2 * make_containers("1", "1.0", "2", "unknown", "", None),
    )
    dashboard_df = jobs.trial_dashboard(spark, tables)
    assert_matches_sql(dashboard_df, sql.TRIAL_DASHBOARD, tables)
    assert row_counts == [dashboard_df.count()]
    assert sum(barcode_flags) == n_steps


def test_skips_repartition_when_input_has_one_file_per_task(spark, monkeypatch):
    monkeypatch.setattr(sizing, "_PARSED_BYTES_PER_TASK", 1)
    cores = spark.sparkContext.defaultParallelism
    materialized_df = workspace.materialize(spark.range(cores, numPartitions=cores))
    assert sizing.is_plain_scan(
        sizing.repartition_for_parsing(
            materialized_df, "id", len(materialized_df.inputFiles())
        )
    )
    assert (
        sizing.repartition_for_parsing(
            materialized_df.coalesce(1), "id"
        ).rdd.getNumPartitions()
        == cores
    )


def test_empty_tables_produce_empty_dashboard(spark, tmp_path):
    assert jobs.trial_dashboard(spark, write_tables(tmp_path)).isEmpty()


def test_large_sample_data_produces_expected_row_count(spark):
    assert (
        jobs.trial_dashboard(spark, get_sample_tables_dir("sf0.1")).count() == 208_809
    )


def write_vendor_file(path, layout, modified_day, *rows):
    records = [[row.get(name, "") for name in layout.columns] for row in rows]
    write_file(
        path,
        to_csv_text([[*map(str.upper, layout.columns)], *records]),
        datetime(2024, 1, modified_day),
    )


def test_folder_run_skips_studies_with_missing_files(spark, tmp_path):
    tables = write_tables(tmp_path / "in", studies=STUDIES, subjects=[subject(1, "1")])
    jobs.trial_dashboard(spark, tables, output=f"{tmp_path}/out")
    previous_files = list_data_files(tmp_path / "out" / "extract_study=st2")

    root = tmp_path / "zone"
    accession = {"accession_number": "65"}
    containers = [
        {**accession, "container_number": n, "screening_number": n}
        for n in ("1", "1", "2")
    ]
    blood_samples = [
        {"barcode": barcode, "sample_type": "Blood"} for barcode in ("6501", "stray")
    ]
    write_file(
        root / "lab1" / "z_older.csv", b"\xff never opened", datetime(2024, 1, 1)
    )
    write_vendor_file(root / "lab1" / "_lab.csv", LAB_LAYOUT, 2, *containers)
    write_vendor_file(root / "list1" / ".list.csv", SAMPLE_LAYOUT, 2, *blood_samples)
    write_vendor_file(root / "lab2" / "alone.csv", LAB_LAYOUT, 2, *containers)
    options = {
        "root": str(root),
        "folders": {f"ST{n}": [f"lab{n}", f"list{n}"] for n in (1, 2, 4)},
        "output": f"{tmp_path}/out",
    }
    assert collect_multiset(
        jobs.dashboard_folder_run(spark, tables, labels=LABELS, **options)
    ) == to_multiset(
        [
            ("ST1", "published", "_lab.csv", ".list.csv", 5, 3, 3, 2, 2),
            ("ST2", "no_sample_file", "alone.csv", *[None] * 6),
            ("ST3", "no_lab_file", *[None] * 7),
        ]
    )
    assert (
        previous_files
        and list_data_files(tmp_path / "out" / "extract_study=st2") == previous_files
    )
    published_files = list_data_files(tmp_path / "out" / "extract_study=st1")
    assert published_files and all(file.endswith(".csv.gz") for file in published_files)
    with pytest.raises(MissingColumnsError, match="accession_number"):
        jobs.dashboard_folder_run(spark, tables, **options)

    sources = {
        "lab_folders": {"ST1": f"{root}/lab1"},
        "sample_folders": {"ST1": f"{root}/list1"},
    }
    dashboard_df = jobs.trial_dashboard(
        spark, tables, study_ids=["ST1"], labels=LABELS, **sources
    )
    assert dashboard_df.count() == 5


def test_tissue_dashboard_tracks_samples_from_biopsy_form_to_result(spark, tmp_path):
    def make_biopsy_row(patient_number, visit, biopsy_date=""):
        return ["ST1", patient_number, visit, *[""] * 7, biopsy_date]

    biopsy_rows = [
        make_biopsy_row("50.0", "W1", "1/9/2024"),
        make_biopsy_row("50", "W1", "1/2/2024"),
        make_biopsy_row("404", "W2"),
    ]
    inventory_csv = "study_id,screening_id,visit_code,received_date\nST1,7,W1,1/5/2024\nST1,7.0,W3\nX,7,W1"
    results_csv = (
        "v,s,i,p,n,t,c,cd3,cd8\n,ST1,,,7,,W1,1,2\n,ST1,,,7,,W1,NA,\n,ST1,,,,,W2,,"
    )
    text_by_path = {
        "r/a_BIOPSY/1.csv": to_csv_text(
            [[*BIOPSY_LABELS.values()], *biopsy_rows, make_biopsy_row("50", "W4")]
        ),
        "r/b_BIOPSY/1.csv": "study_id\nST1",
        "r/a_inv/1.csv": inventory_csv,
        "r/a_res/1.csv": results_csv,
    }
    tables = write_tables(
        tmp_path / "in",
        studies=STUDIES,
        subjects=[
            subject(n, "7", patient_number="50", site_number=f"site {n}")
            for n in (1, 2)
        ],
        landing_files=[
            {"file_path": path, "file_text": text}
            for path, text in text_by_path.items()
        ],
    )
    tracker_df = jobs.tissue_dashboard(spark, tables, output=f"{tmp_path}/out")
    assert collect_multiset(tracker_df.drop("study_id", "arm_name")) == to_multiset(
        [
            (
                "7",
                "W1",
                "site 2",
                2,
                1,
                2,
                2,
                datetime(2024, 1, 2),
                date(2024, 1, 5),
                "tested",
            ),
            (None, "W2", None, 1, 0, 1, 0, None, None, "received"),
            ("7", "W3", "site 2", 0, 1, 0, 0, None, None, "received"),
            ("7", "W4", "site 2", 1, 0, 0, 0, None, None, "collected"),
        ]
    )
    assert all("tracker/extract_study=st1" in file for file in tracker_df.inputFiles())
    assert (
        spark.read.parquet(f"{tmp_path}/out/rejected").first().file_path
        == "r/b_BIOPSY/1.csv"
    )
