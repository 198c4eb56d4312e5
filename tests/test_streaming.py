"""Tests that streaming jobs match their batch equivalents across micro-batches and restarts."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.hostile import generate_fuzz_tables
from tests.support import to_multiset, collect_multiset, write_rows, write_tables
from trialweave.cli import STREAM_JOBS
from trialweave.operators.sizing import estimate_input_bytes
from trialweave.session import session_settings
from trialweave.sinks import keyed
from trialweave.sinks.keyed import KeyedTable
from trialweave.sinks.retention import Retention
from trialweave.sources.tables import read_table
from trialweave.streaming import jobs
from trialweave.streaming.landing import get_accepted_readings, get_quarantined_input
from trialweave.streaming.runner import STATE_SETTINGS

STREAMED_TABLES = ("slides", "slide_files", "visits", "lab_containers", "landing_files")
STREAM_STATIC_JOBS = ("stream_slide_inventory", "stream_unseen_scans")


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_stream_matches_batch_regardless_of_order_and_restarts(
    spark, hostile, tmp_path, monkeypatch, name
):
    options = {"tables": hostile} if name in STREAM_STATIC_JOBS else {}

    def build_stream():
        return STREAM_JOBS[name](spark, f"{tmp_path}/in", f"{tmp_path}/out", **options)

    tables = generate_fuzz_tables(seed=1)
    for rows in tables.values():
        random.Random(0).shuffle(rows)
    for part in range(2):
        for table in STREAMED_TABLES:
            write_rows(
                tmp_path / "in" / table / f"{part}.parquet",
                table,
                tables[table][part::2],
            )
        streamed_df = build_stream().catch_up(state_partitions=2)

    monkeypatch.setattr(
        jobs, "read_arrivals", lambda *args: read_table(spark, hostile, args[2])
    )
    batch_job = build_stream()
    batch_rows = collect_multiset(batch_job.prepare(batch_job.rows, None))
    assert batch_rows and collect_multiset(streamed_df) == batch_rows


def test_scans_are_queued_once_without_reparsing_inventory(spark, tmp_path):
    inventory_rows = [{"sheet_row": 1, "barcode": "stored", "scan_date": "43846"}]
    tables = write_tables(tmp_path / "tables", slide_inventory=inventory_rows)
    build_stream = jobs.stream_unseen_scans
    for batch_id, barcodes in enumerate([["stored", "new", "new"], ["new", "later"]]):
        base_scan = {"scan_date": datetime(2020, 1, 16), "file_path": "lib/a.svs"}
        scans = [{**base_scan, "barcode": barcode} for barcode in barcodes]
        write_rows(tmp_path / "in" / "slides" / f"{batch_id}.parquet", "slides", scans)
        queue = build_stream(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", tables=tables, prefix="lib"
        )
        queue.catch_up()

    changes_df = spark.read.parquet(f"{tmp_path}/out/table/changes")
    assert collect_multiset(changes_df, "barcode", "version_number") == to_multiset(
        [("new", 1), ("later", 2)]
    )
    assert not any(
        tables in file for file in queue.prepare(queue.read(), None).inputFiles()
    )


def test_bytes_read_per_batch_do_not_grow_with_queue_history(
    spark, tmp_path, monkeypatch
):
    def spy_read_layers(table, through, near):
        df = original_read_layers(table, through, near)
        bytes_read[through] = max(
            bytes_read.get(through, 0),
            len(df.inputFiles()) and estimate_input_bytes(df),
        )
        return df

    def make_scan(index):
        scan_date = datetime(2020, 1, 1) + timedelta(minutes=index)
        return {
            "barcode": f"{index * 7919 % 100_003}",
            "scan_date": scan_date,
            "file_path": "lib/a",
        }

    bytes_read = {}
    original_read_layers = KeyedTable.read_layers
    monkeypatch.setattr(KeyedTable, "read_layers", spy_read_layers)
    monkeypatch.setattr(keyed, "RANGE_BYTES", 10_000)
    # Two small batches, each repeating the latest scans. The second follows 10x as much history.
    batches = [
        range(3000),
        range(2990, 3010),
        range(3010, 30_000),
        range(29_990, 30_010),
    ]
    tables = write_tables(tmp_path / "tables")
    for batch_id, batch in enumerate(batches):
        write_rows(
            tmp_path / "in" / "slides" / f"{batch_id}.parquet",
            "slides",
            map(make_scan, batch),
        )
        io_paths = f"{tmp_path}/in", f"{tmp_path}/out"
        queue = jobs.stream_unseen_scans(spark, *io_paths, tables=tables, prefix="lib")
        queue.start(retention=Retention()).awaitTermination()

    assert queue.read().count() == queue.read().distinct().count() == 30_010
    assert (
        0 < bytes_read[3] < 3 * bytes_read[1]
        and bytes_read[3] < estimate_input_bytes(queue.read()) / 10
    )
    assert len(list(tmp_path.glob("out/table/index/*"))) == 2


def test_replaying_written_but_uncommitted_batch_is_idempotent(
    spark, tmp_path, monkeypatch
):
    def write_visit(visit_id, visit_date, name):
        visit = {
            "visit_id": visit_id,
            "patient_rec_id": 1,
            "visit_date": visit_date,
            "visit_name": name,
        }
        write_rows(
            tmp_path / "in" / "visits" / f"{visit_id}.parquet", "visits", [visit]
        )

    def upsert_then_fail(table, rows, version):
        original_upsert(table, rows, version)
        raise InterruptedError

    write_visit(1, date(2024, 1, 9), "Randomization Visit")
    stream = jobs.stream_subject_status(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    original_upsert = KeyedTable.upsert
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        stream.catch_up(state_partitions=2)
    write_visit(2, date(2024, 1, 2), "Screening")
    assert stream.catch_up().collect() == [(1, 1, date(2024, 1, 9), "Randomized", 2)]


def test_watermark_evicts_state_and_keeps_on_time_matches(spark, tmp_path):
    def write_event(table, month):
        event_time = datetime(2023, month, 1, 23)
        path = f"{month}.svs"
        scan = {"slide_id": month, "file_path": path, "scan_date": event_time}
        image = {
            "file_path": f"/m/{path}",
            "modified_at": event_time + timedelta(hours=2),
        }
        row = scan if table == "slides" else image
        write_rows(tmp_path / "in" / table / f"{month}.parquet", table, [row])

    for month in (1, 2, 6):
        write_event("slides", month)
        write_event("slide_files", month)
    write_event("slides", 5)
    stream = jobs.stream_scan_file_match(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", mount="/m", max_lateness_days=31
    )
    stream.catch_up(state_partitions=1)
    write_event("slide_files", 5)
    assert collect_multiset(stream.catch_up(), "slide_id") == to_multiset(
        zip([1, 2, 5, 6])
    )
    with session_settings(spark, STATE_SETTINGS):
        state_df = spark.read.load(
            f"{tmp_path}/out/progress", "statestore", joinSide="left"
        )
        assert collect_multiset(state_df, "value.slide_id") == to_multiset(zip([5, 6]))


def test_rejected_feed_input_is_quarantined_with_reason(spark, tmp_path):
    valid_path = "feeds/a/x_20240101.csv"
    invalid_path = "feeds/a/y.csv"
    contents = {
        valid_path: "date,subject\n1/2/2024\n1/2/2024,NA\n,1\nsoon,1\n1/2/2024,7.0",
        invalid_path: "subject\n1\n2",
    }
    files = [
        {"file_path": path, "file_text": text, "modified_at": datetime(2024, 1, 1)}
        for path, text in contents.items()
    ]
    write_rows(tmp_path / "in" / "landing_files" / "0.parquet", "landing_files", files)
    ingested_df = jobs.stream_feed_ingest(
        spark, f"{tmp_path}/in", f"{tmp_path}/out"
    ).catch_up()
    assert get_accepted_readings(ingested_df).collect() == [
        (valid_path, 5, date(2024, 1, 1), "7", date(2024, 1, 2), None)
    ]
    assert collect_multiset(get_quarantined_input(ingested_df)) == to_multiset(
        [
            (valid_path, 1, "ragged_record", "1/2/2024"),
            (valid_path, 2, "missing_subject", "1/2/2024,NA"),
            (valid_path, 3, "missing_date", ",1"),
            (valid_path, 4, "unreadable_date", "soon,1"),
            (invalid_path, None, "missing_label", None),
        ]
    )
