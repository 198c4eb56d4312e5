"""Tests for the parameters, reports and persisted outputs of the landing-zone jobs."""

import json
from datetime import date, datetime

import pytest

from tests.support import to_multiset, collect_multiset, write_tables
from trialweave.plans.landing import jobs, sql
from trialweave.plans.landing.extracts import BIOPSY_LABELS
from trialweave.sources.tables import read_table


def write_landing_tables(directory, file_contents, day=1, **extra_tables):
    """Write input tables whose landing files were modified on the same day, in the given order."""
    files = [
        {
            "file_path": path,
            "file_text": text,
            "modified_at": datetime(2024, 2, day, hour),
        }
        for hour, (path, text) in enumerate(file_contents.items())
    ]
    return write_tables(directory, landing_files=files, **extra_tables)


def test_header_and_rename_audits(spark, tmp_path, caplog):
    rename_rule = {"oldColumnName": "ID", "newColumnName": "Samples.id"}
    file_contents = {
        "r/s1_h_inv/a_20201101.csv": "id,old",
        "r/s1_h_inv/a_20201202.csv": 'id,"x,y",id',
        "r/s2_H_INV/b_20201110.csv": "site,id",
        "r/s3_h_res/c_20201110.csv": "id",
        "r/s1_h_inv/rules.json": json.dumps(
            [rename_rule, rename_rule, {"newColumnName": "Study.arm"}, {}]
        ),
        "r/s1_h_inv/draft.json": json.dumps(rename_rule),
    }
    tables_dir = write_landing_tables(tmp_path / "in", file_contents)
    counts_df = jobs.header_label_counts(spark, tables_dir, kinds={"stock": ["_inv$"]})
    assert collect_multiset(counts_df) == to_multiset(
        [("stock", "id", 3), ("stock", "x,y", 1), ("stock", "site", 1)]
    )

    audit_df = jobs.rename_audit(spark, tables_dir, output=f"{tmp_path}/report")
    assert collect_multiset(audit_df) == to_multiset([("ID", "id"), (None, "arm")])
    report_rows = collect_multiset(
        spark.read.parquet(f"{tmp_path}/report"), "file_path", "problem"
    )
    assert report_rows == to_multiset(
        [("r/s1_h_inv/draft.json", "not_an_array_of_objects")]
    )
    assert "invalid rule files" in caplog.text


def test_entire_rule_file_must_be_json_array_of_objects(spark, tmp_path):
    valid_json = '[{"oldColumnName":"a","newColumnName":"b"}]'
    expected_problems = {
        valid_json + ', "x": 1': "not_json",
        valid_json + ', "closed": true} junk': "not_json",
        valid_json + ',"x"]': "not_json",
        valid_json + "," + valid_json: "not_json",
        valid_json + valid_json: "not_json",
        valid_json.replace('"', "'"): "not_json",
        valid_json[:-1]: "not_json",
        json.dumps(valid_json): "not_an_array_of_objects",
        '[{}, "{}"]': "not_an_array_of_objects",
        "[{}, []]": "not_an_array_of_objects",
        "null": "not_an_array_of_objects",
        " ": "empty",
    }
    expected_entries = {
        '[{"op":{"k":1,"k":2},"oldColumnName":"c","newColumnName":"d"}]': (
            None,
            "c",
            "d",
        ),
        '[{"op":1e999,"oldColumnName":["x"],"newColumnName":true}]': (None, None, None),
        r' [{"o\u0070":"","oldColumnName":"_\"1\\","newColumnName":"{}"}] ': (
            "",
            '_"1\\',
            "{}",
        ),
        '[{"_op":"x","nested":{"op":"y"}}]': (None, None, None),
    }
    file_contents = {
        f"r/d/{i}.json": text
        for i, text in enumerate([*expected_problems, *expected_entries, "[]"])
    }
    tables_dir = write_landing_tables(tmp_path, file_contents)
    problem_rows = jobs.rule_file_problems(spark, tables_dir).collect()
    assert {
        file_contents[row.file_path]: row.problem for row in problem_rows
    } == expected_problems
    entry_rows = jobs.rule_file_entries(spark, tables_dir).collect()
    assert {
        file_contents[row.file_path]: row[2:] for row in entry_rows
    } == expected_entries


def test_required_dataset_without_snapshot_raises(spark, tmp_path):
    tables_dir = write_landing_tables(
        tmp_path, {"r/full/a.csv": "", "r/bare/a.txt": ""}
    )
    assert (
        jobs.newest_file_per_dataset(spark, tables_dir, required=["r/full"]).count()
        == 2
    )
    with pytest.raises(FileNotFoundError, match="r/absent, r/bare"):
        jobs.newest_file_per_dataset(
            spark, tables_dir, required=["r/full", "r/bare", "r/absent"]
        )


def test_manifest_is_overwritten_only_on_days_its_job_ran(spark, tmp_path):
    def write_manifests(day, *marker_paths):
        file_contents = dict.fromkeys(
            [
                f"feeds/a/dosing_2020120{day}.csv",
                "x/a/dosing_20200101.csv",
                *marker_paths,
            ]
        )
        tables_dir = write_landing_tables(tmp_path / f"day{day}", file_contents, day)
        options = {"dataset_roots": ["feeds"], "run_date": date(2024, 2, day)}
        jobs.input_manifests(spark, tables_dir, output=f"{tmp_path}/out", **options)

    write_manifests(1, "status/flow.done", "status/cytokine.done")
    write_manifests(2, "status/flow.done")
    for consumer, file_name in (
        ("cytokine", "dosing_20201201.csv"),
        ("flow", "dosing_20201202.csv"),
    ):
        manifest_df = spark.read.csv(f"{tmp_path}/out/{consumer}", header=True)
        assert [row.asDict() for row in manifest_df.collect()] == [
            {
                "file_path": f"feeds/a/{file_name}",
                "file_name": file_name,
                "original_name": "dose_<DATE>",
            }
        ]


def test_biopsy_form_with_missing_labels_is_reported_without_fallback_to_older_file(
    spark, tmp_path
):
    labels = list(BIOPSY_LABELS.values())
    complete_csv = ",".join(labels) + "\nST1\nST2"
    file_contents = {
        "r/A_BIOPSY/1.csv": complete_csv,
        "r/B_BIOPSY/1.csv": complete_csv,
        "r/B_BIOPSY/2.csv": ",".join(labels[:-2]) + "\nST1",
    }
    tables_dir = write_landing_tables(
        tmp_path / "in",
        file_contents,
        studies=[{"study_id": "ST1"}, {"study_id": "ST2"}],
    )
    extract_df = jobs.biopsy_extract(
        spark, tables_dir, study_ids=["ST1"], output=f"{tmp_path}/report"
    )
    assert collect_multiset(extract_df, "study_id", "specimen_type") == to_multiset(
        [("ST1", "Tissue")]
    )
    report_rows = collect_multiset(
        spark.read.parquet(f"{tmp_path}/report"), "file_path", "missing_labels"
    )
    assert report_rows == to_multiset([("r/B_BIOPSY/2.csv", labels[-2:])])
