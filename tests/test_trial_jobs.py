"""Tests for the results and persisted outputs of the subject, container and sample jobs."""

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.cases import specimen_cases
from tests.support import (
    assert_matches_sql,
    to_multiset,
    list_data_files,
    get_physical_plan,
    collect_multiset,
    count_shuffled_rows,
    write_rows,
    write_tables,
)
from trialweave.operators import sizing
from trialweave.plans.assays.jobs import assay_unpivot
from trialweave.plans.assays.tracing import trace_results
from trialweave.plans.lab import history, quality
from trialweave.plans.lab import jobs as lab
from trialweave.plans.lab import sql as lab_sql
from trialweave.plans.lab.history import ContainerRegistry
from trialweave.plans.specimens import jobs as specimens
from trialweave.plans.specimens.picking import write_pick_lists
from trialweave.plans.subjects import jobs as subjects
from trialweave.plans.subjects.exports import extract_recorded_statuses
from trialweave.session import session_settings
from trialweave.sinks import keyed
from trialweave.sinks.versioned import VersionedTable
from trialweave.sources import vendor_files
from trialweave.sources.tables import read_table, read_tables

FILE = {
    "study_id": "ST1",
    "file_path": "a/b_20240101.csv",
    "file_modified": datetime(2024, 1, 1),
}
STUDIES = [
    {"study_rec_id": 1, "study_id": "ST1"},
    {"study_rec_id": 2, "study_id": "ST2"},
]


def make_subjects(count):
    return [
        {"patient_rec_id": n, "study_rec_id": 1, "screening_number": str(n)}
        for n in range(1, count + 1)
    ]


def test_recorded_status_takes_precedence_over_latest_visit(spark, tmp_path):
    visits = [
        *[(subject_id, 1, "Screening") for subject_id in (1, 2, 3)],
        *[(subject_id, 2, "Randomization Visit") for subject_id in (1, 2, 4)],
        (3, 1, "Screen Failure"),
        (4, 3, "Week 4"),
    ]
    export_name = "ST1".ljust(24, "_") + "20201110.csv"
    record_keys = [
        {"source_file_rec_id": 1, "origin_rec_id": number} for number in (1, 6)
    ]
    tables = write_tables(
        tmp_path,
        studies=STUDIES,
        subjects=make_subjects(5),
        visits=[
            {
                "visit_id": n,
                "patient_rec_id": subject_id,
                "visit_date": date(2020, 1, day),
                "visit_name": name,
            }
            for n, (subject_id, day, name) in enumerate(visits)
        ],
        source_subjects=[
            {
                **key,
                "source_file_name": export_name,
                "screening_number": str(key["origin_rec_id"]),
            }
            for key in record_keys
        ],
        source_attributes=[
            {**key, "attribute_name": "SUBJECT_STATUS", "attribute_value": "Completed"}
            for key in record_keys
        ],
    )
    result_df = subjects.subject_status(
        spark, tables, study_ids=["ST1"], run_date=date(2021, 3, 1)
    )
    derived_statuses = {
        "2": "Randomized",
        "3": "Screen Failure",
        "4": "OTHER",
        "5": "OTHER",
    }
    assert collect_multiset(
        result_df, "screening_number", "subject_status", "file_name", "file_date"
    ) == to_multiset(
        [("1", "Completed", export_name, date(2020, 11, 10))]
        + [
            (*status, "warehouse", date(2021, 2, 28))
            for status in derived_statuses.items()
        ]
    )


def test_lineage_depth_is_limited_per_sample_type(spark, tmp_path):
    trees = {
        "Nasal Swab": {
            "N1": None,
            "N2": "N1",
            "N3": "N2",
            "N4": "N2",
            "N5": None,
            "N9": "lost",
        },
        "Serum": {"R1": None, "R2": "R1", "R3": "R2", "R4": "R3", "R5": "R4"},
        "Blood": {"B1": None, "B2": "B1"},
        "Saliva": {"V1": None},
    }
    samples = [
        {
            **FILE,
            "sample_type": sample_type,
            "barcode": barcode,
            "parent_barcode": parent,
        }
        for sample_type, tree in trees.items()
        for barcode, parent in tree.items()
    ]
    tables = write_tables(tmp_path, repo_samples=samples)

    def get_lineage_paths(**options):
        lineage_df = specimens.specimen_lineage(spark, tables, **options)
        paths = lineage_df.select(lineage_df.colRegex(r"`l\d_barcode`")).collect()
        return sorted("/".join(filter(None, path)) for path in paths)

    assert get_lineage_paths() == ["B1", "N1/N2/N3", "N1/N2/N4", "N5", "R1/R2"]
    assert get_lineage_paths(depths={"Serum": 4}) == ["R1/R2/R3/R4"]
    excluded_df = specimens.lineage_exclusions(spark, tables, depths={"Serum": 4})
    assert collect_multiset(
        excluded_df.filter("sample_type = 'Serum'"), "barcode"
    ) == to_multiset([("R5",)])


@pytest.mark.parametrize(("match_nulls", "shortfalls"), [(True, [0]), (False, [-1, 1])])
def test_null_join_keys_match_only_with_match_nulls(
    spark, tmp_path, match_nulls, shortfalls
):
    shipped_container = {**FILE, "shipped_to": "Central Biorepository"}
    tables = write_tables(
        tmp_path, lab_containers=[shipped_container], repo_samples=[FILE]
    )
    result_df = specimens.visit_count_reconciliation(
        spark, tables, match_nulls=match_nulls
    )
    assert collect_multiset(result_df, "shortfall") == to_multiset(zip(shortfalls))


def test_grand_total_rows_are_returned_for_empty_input(spark, tmp_path):
    tables = write_tables(tmp_path)
    assert lab.approx_specimen_counts(spark, tables).collect() == [(None, 0, 0, 0, 0)]
    summary_df = subjects.enrollment_summary(spark, tables)
    assert summary_df.collect() == [("total", None, None, None, 0, 0, 0, 0, None)]


def test_unpivot_accepts_anchors_and_first_assay_options(spark, tmp_path):
    tables = write_tables(
        tmp_path, assay_results=[{"sample_id": "a", "cd3": 1.0, "cd4": 25.0}]
    )
    result_df = assay_unpivot(spark, tables, anchors=["sample_id"], first_assay=8)
    assert result_df.collect() == [("a", "cd4", "25.0")]


def test_lab_merge_handles_interruption_and_out_of_order_files(
    spark, hostile, tmp_path, monkeypatch
):
    lab_df = read_table(spark, hostile, "lab_containers")
    registry = ContainerRegistry(spark, str(tmp_path))
    registry.merge(
        lab_df, vendor_files.get_current_files(vendor_files.get_distinct_files(lab_df))
    )
    rows_before = collect_multiset(registry.containers())
    original_write = VersionedTable.write

    def fail_on_ledger_write(table, df, version=None):
        if set(df.columns) == set(vendor_files.FILE_KEYS):
            raise InterruptedError
        return original_write(table, df, version)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "write", fail_on_ledger_write)
        registry.merge(lab_df)
    assert collect_multiset(registry.containers()) == rows_before

    registry.merge(lab_df)
    stored_files = list_data_files(tmp_path)
    registry.merge(lab_df)
    assert list_data_files(tmp_path) == stored_files
    assert_matches_sql(registry.containers(), lab_sql.LAB_CONTAINER_UPSERT, hostile)
    missing_id_df = lab_df.filter(
        (col("accession_number") == "NA") | (col("container_number") == "")
    )
    assert collect_multiset(registry.quarantine()) == collect_multiset(missing_id_df)


def test_merge_reads_only_key_ranges_of_delivered_study(spark, tmp_path, monkeypatch):
    def spy_merge(stored_df, incoming_df):
        file_counts.append(len(stored_df.inputFiles()))
        return original_merge(stored_df, incoming_df)

    def make_delivery(study, day, count):
        file = {
            "study_id": study,
            "file_path": f"{day}",
            "file_modified": datetime(2024, 1, day),
        }
        return [
            {**file, "accession_number": f"{n}", "container_number": "1"}
            for n in range(count)
        ]

    file_counts = []
    original_merge = history._merge_containers
    monkeypatch.setattr(history, "_merge_containers", spy_merge)
    monkeypatch.setattr(keyed, "RANGE_BYTES", 4_000)
    initial_rows = [
        row for study in "ABCDEFGHIJ" for row in make_delivery(study, 1, 4000)
    ]
    tables = write_tables(
        tmp_path / "in", lab_containers=initial_rows + make_delivery("C", 2, 4100)
    )
    lab_df = read_table(spark, tables, "lab_containers")
    registry = ContainerRegistry(spark, f"{tmp_path}/out")
    registry.merge(lab_df.filter("file_path = '1'"))
    stored_file_count = len(registry.containers().inputFiles())
    registry.merge(lab_df)
    assert file_counts[1] < stored_file_count / 2
    assert_matches_sql(registry.containers(), lab_sql.LAB_CONTAINER_UPSERT, tables)


def test_container_merge_and_read_have_bounded_partition_sizes(
    spark, tmp_path, monkeypatch
):
    def make_container(day, accession, status):
        file = {
            "study_id": "S",
            "file_path": f"{day}",
            "file_modified": datetime(2024, 1, day),
        }
        return {
            **file,
            "accession_number": accession,
            "container_number": "1",
            "specimen_status": status,
        }

    def get_max_partition_size(df):
        return max(
            count for _, count in df.groupBy(spark_partition_id()).count().collect()
        )

    monkeypatch.setattr(sizing, "MIN_COUNTED_BYTES", 0)
    monkeypatch.setattr(sizing, "SORTED_ROWS_PER_TASK", 200)
    accessions = {
        split: ["hot"] * 100 + [f"{split}{n}" for n in range(300)] for split in "abc"
    }
    for split in accessions:
        rows = [
            make_container(day, accession, f"{day}{split}")
            for day in (1, 2)
            for accession in accessions[split]
        ]
        write_rows(tmp_path / "lab_containers.parquet" / split, "lab_containers", rows)
    containers_df = lab.lab_container_upsert(spark, str(tmp_path))
    statuses = {
        f"{accession}01": f"2{split}"
        for split in accessions
        for accession in accessions[split]
    }
    assert collect_multiset(
        containers_df, "specimen_id", "specimen_status", "files_seen"
    ) == to_multiset((*status, 2) for status in statuses.items())
    assert get_max_partition_size(containers_df) < 200

    stored_df = spark.createDataFrame([], history._CONTAINER_SCHEMA)
    merged_df = history._merge_containers(
        stored_df, read_table(spark, str(tmp_path), "lab_containers")
    )
    assert get_max_partition_size(merged_df) < 200
    assert "Sort" not in get_physical_plan(merged_df).rpartition("Exchange")[2]


def test_skewed_many_to_many_status_join_is_spread_across_tasks(spark, tmp_path):
    record_key = {"source_file_rec_id": 1, "origin_rec_id": 1}
    status_attribute = {**record_key, "attribute_name": "SUBJECT_STATUS"}
    tables = write_tables(
        tmp_path,
        studies=[{"study_rec_id": 1, "study_id": "S"}],
        subjects=[{"patient_rec_id": 1, "study_rec_id": 1, "screening_number": "1"}],
        source_subjects=[
            {**record_key, "source_file_name": "S.csv", "screening_number": "1"}
        ]
        * 2000,
        source_attributes=[
            {**status_attribute, "attribute_value": f"{number}"}
            for number in range(2000)
        ],
    )
    export_dfs = read_tables(
        spark, tables, "studies", "source_subjects", "source_attributes"
    )
    results = {
        "recorded_status": extract_recorded_statuses(*export_dfs, keep_repeats=True),
        "subject_status": subjects.subject_status(spark, tables),
    }
    for status_column, result_df in results.items():
        counts_by_task = Counter()
        counts_by_status = Counter()
        with_task_df = result_df.withColumn("task", spark_partition_id())
        for task, status, count in (
            with_task_df.groupBy("task", status_column).count().collect()
        ):
            counts_by_task[task] += count
            counts_by_status[status] += count
        assert counts_by_status == {f"{number}": 2000 for number in range(2000)}
        assert max(counts_by_task.values()) < 0.4 * counts_by_task.total()


def test_pick_lists_are_sorted_and_stale_lists_are_dropped(spark, tmp_path):
    case = specimen_cases.CASES["testing_pick_list"]
    output = f"{tmp_path}/out"
    tables = write_tables(tmp_path, **case.tables)
    picks_df = specimens.testing_pick_list(spark, tables, output=output)
    written_df = spark.read.parquet(f"{output}/version_number=1/study=S")
    assert [row.pick_order for row in written_df.collect()] == [1, 2]
    assert write_pick_lists(picks_df.drop("pick_order").limit(0), output).isEmpty()


def test_each_input_row_is_passed_or_quarantined_exactly_once(spark, hostile, tmp_path):
    report_df = lab.lab_quality_report(spark, hostile, output=str(tmp_path))
    input_df = vendor_files.get_current_rows(
        read_table(spark, hostile, "lab_containers")
    )
    passed_df = spark.read.parquet(f"{tmp_path}/version_number=1/verdict=passed")
    quarantined_df = spark.read.parquet(
        f"{tmp_path}/version_number=1/verdict=quarantined"
    )
    assert collect_multiset(
        passed_df.union(quarantined_df), *input_df.columns
    ) == collect_multiset(input_df)
    assert passed_df.count() == sum(row.passing_rows for row in report_df.collect())
    assert all(row.faults for row in quarantined_df.collect())


def test_validated_rows_are_written_without_shuffle_or_sort(
    spark, tmp_path, monkeypatch
):
    def capture_plan_and_write(df, location, partition_by):
        df.createOrReplaceTempView("checked")
        spark.sql(
            f"CREATE TABLE verdicts ({df.schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION '{tmp_path}/planned'"
        )
        plans.append(
            spark.sql("EXPLAIN INSERT INTO verdicts TABLE checked").first().plan
        )
        spark.sql("DROP TABLE verdicts")
        spark.catalog.dropTempView("checked")
        return original_replace_table(df, location, partition_by)

    plans = []
    original_replace_table = quality.replace_table
    monkeypatch.setattr(quality, "replace_table", capture_plan_and_write)
    containers = [
        {
            **FILE,
            "accession_number": "65",
            "container_number": f"{n}",
            "screening_number": number,
        }
        for n, number in enumerate(["1", "2.0", "unknown", "unknown", None])
    ]
    tables = write_tables(
        tmp_path,
        studies=STUDIES,
        subjects=make_subjects(5000),
        lab_containers=containers,
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        report_df = lab.lab_quality_report(spark, tables)
    assert report_df.collect() == [("ST1", 5, 0, 0, 1, 2, 0, 0, 2)]
    (plan,) = plans
    assert (
        "WriteFiles" in plan
        and "Sort" not in plan
        and "Exchange hashpartitioning" not in plan
    )


def test_summaries_are_not_republished_without_new_deliveries(spark, hostile, tmp_path):
    lab.freshness_gated_publish(spark, hostile, output=str(tmp_path))
    published_files = list_data_files(tmp_path)
    rerun_df = lab.freshness_gated_publish(
        spark, hostile, run_date=date(2024, 2, 2), output=str(tmp_path)
    )
    assert list_data_files(tmp_path) == published_files
    assert_matches_sql(rerun_df, lab_sql.FRESHNESS_GATED_PUBLISH, hostile)


def test_extract_refresh_is_idempotent(spark, hostile, tmp_path):
    lab.study_extract_refresh(spark, hostile, output=str(tmp_path))
    rerun_df = lab.study_extract_refresh(spark, hostile, output=str(tmp_path))
    assert_matches_sql(rerun_df, lab_sql.STUDY_EXTRACT_REFRESH, hostile)


@pytest.mark.usefixtures("as_at_scale")
def test_typo_candidates_ignore_duplicates_and_nulls(spark, tmp_path):
    containers = [
        ("65", "1"),
        ("65", "2"),
        ("65", "3"),
        ("66", None),
        ("67", "2"),
        (None, "2"),
    ]
    root_samples = [
        ("6X01", "2"),
        ("6X01", None),
        ("6701", "2"),
        ("660", None),
        (None, "2"),
        ("", "2"),
    ]
    tables = write_tables(
        tmp_path,
        lab_containers=[
            {
                **FILE,
                "accession_number": accession,
                "container_number": "1",
                "screening_number": number,
            }
            for accession, number in 3 * containers
        ],
        repo_samples=[
            {**FILE, "barcode": barcode, "screening_number": number}
            for barcode, number in 3 * root_samples
        ],
    )
    assert collect_multiset(
        specimens.barcode_typo_candidates(spark, tables)
    ) == to_multiset(
        [
            ("ST1", "6X01", "6501", True, 2),
            ("ST1", "6X01", "6601", False, 2),
            ("ST1", "660", "6601", False, 1),
        ]
    )


@pytest.mark.usefixtures("as_at_scale")
def test_tracing_shuffles_untested_specimens_once_and_keeps_unmatched_results(
    spark, tmp_path
):
    base_container = {**FILE, "container_number": "1"}
    containers = [
        {**base_container, "accession_number": accession}
        for accession in [*map(str, range(1000)), "7", None]
    ]
    withdrawn_container = {
        **base_container,
        "accession_number": "gone",
        "file_modified": datetime(2023, 1, 1),
    }
    expected = 2 * [
        ("ST1", "701", "traced"),
        ("ST1", "gone01", "withdrawn"),
        ("ST1", "stray", "unknown_specimen"),
        ("ST2", "701", "unknown_specimen"),
        ("ST1", None, "unidentified"),
        (None, "701", "unidentified"),
    ]
    results = [
        {"study_id": study, "sample_id": sample} for study, sample, _ in expected
    ]
    tables = write_tables(
        tmp_path,
        lab_containers=[*containers, withdrawn_container],
        assay_results=results,
    )
    traced_df = trace_results(
        *read_tables(spark, tables, "assay_results", "lab_containers")
    )
    traced_df = traced_df.select("study_id", "sample_id", "outcome")
    assert collect_multiset(traced_df) == to_multiset(expected)
    assert 1000 < count_shuffled_rows(traced_df) < 1100
