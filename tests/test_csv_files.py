"""Tests that CSV files parse like CSV text in a column. The malformed quoting is synthetic."""

import csv
import io
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from tests.hostile import to_csv_text
from tests.support import to_multiset, collect_multiset, write_file
from trialweave.session import session_settings
from trialweave.sources import csv_files, landing
from trialweave.sources.csv_files import (
    compute_csv_splits,
    read_header_row,
    read_stretch,
    survey_piece,
)
from trialweave.sources.delimited import (
    read_csv,
    read_string_table,
    find_unsplittable_files,
)
from trialweave.sources.vendor_files import SAMPLE_LAYOUT, read_latest_files

CSV_FRAGMENTS = [
    "a",
    "é",
    ",",
    ',"',
    '"',
    '""',
    "\n",
    '\n"',
    "\r\n",
    "\r",
    " ",
    "\ufeff",
]

csv_text_strategy = st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=60).map("".join)


def read_numbered_rows(text: str, chunk_bytes: int) -> list[tuple[int, str]]:
    """Scan CSV text in chunks to compute splits, then read them as (row number, row) pairs."""
    file = io.BytesIO(text.encode())
    size = len(text.encode())
    offsets = range(0, size, chunk_bytes)
    chunk_scans = [
        next(survey_piece(file, offset, offset + chunk_bytes)) for offset in offsets
    ]
    batches = (
        batch
        for split in compute_csv_splits(chunk_scans)
        for batch in read_stretch(file, *split)
    )
    return [
        row
        for first_row_number, rows in batches
        for row in enumerate(rows, first_row_number)
    ]


@settings(max_examples=1000, deadline=None)
@given(csv_text_strategy, st.integers(1, 20))
def test_rows_are_independent_of_chunk_size(text, chunk_bytes):
    assert read_numbered_rows(text, chunk_bytes) == read_numbered_rows(text, 1000)


@settings(deadline=None)
@given(
    st.lists(st.lists(csv_text_strategy, min_size=2, max_size=3), max_size=8),
    st.integers(1, 50),
)
def test_splits_well_formed_files_at_row_boundaries(records, chunk_bytes):
    def serialize_row(row: list[str]) -> str:
        csv.writer(buffer := io.StringIO()).writerow(row)
        return buffer.getvalue().removesuffix("\r\n")

    rows = [serialize_row(row) for row in records]
    assert read_numbered_rows("\r\n".join(["a,b", *rows]), chunk_bytes) == list(
        enumerate(rows, 1)
    )


def test_reads_header_of_any_length_without_reading_whole_file():
    header = 'a,"' + "long\n" * 20_000 + '",b'
    file = io.BytesIO(f"\ufeff\r\n{header}\r\n".encode() + b"\xff\n" * 1_000_000)
    assert read_header_row(file) == header and file.tell() < 3 * len(header)
    assert read_header_row(io.BytesIO(b"\n\r\n")) is None
    assert read_header_row(io.BytesIO(b'"never closed\nnext')) == '"never closed'


@pytest.mark.parametrize("piece_bytes", [7, csv_files.PIECE_BYTES])
def test_files_and_text_column_yield_same_headers_and_records(
    spark, tmp_path, monkeypatch, piece_bytes
):
    monkeypatch.setattr(csv_files, "PIECE_BYTES", piece_bytes)
    rng = random.Random(piece_bytes)
    texts = {
        f"{'_.x'[n % 3]}{n}.csv": "".join(rng.choices(CSV_FRAGMENTS, k=n % 50))
        for n in range(600)
    }
    texts["lone return.csv"] = "a,b\n1,x\n2,y\rz\n3,w\n4,v\n"
    for name, text in texts.items():
        write_file(tmp_path / name, text)
    text_df = spark.createDataFrame(
        list(texts.items()), "file_path string, file_text string"
    )
    files_df = landing.read_landing_zone(spark, "unused", str(tmp_path))

    text_df, files_df = map(landing.with_labels, (text_df, files_df))
    assert collect_multiset(files_df, "file_path", "labels") == collect_multiset(
        text_df, "file_path", "labels"
    )
    actual = collect_multiset(landing.records(files_df, "file_path"))
    assert actual == collect_multiset(landing.records(text_df, "file_path"))
    assert {
        ("lone return.csv", 2, ("2", "y\rz")),
        ("lone return.csv", 4, ("4", "v")),
    } < set(actual)


@pytest.mark.parametrize(
    ("name", "note"), [("list.csv", "a, b"), ("_list.csv", 'a\n"b"\r\n,c')]
)
def test_splits_large_vendor_file_across_partitions(
    spark, tmp_path, monkeypatch, name, note
):
    monkeypatch.setattr(csv_files, "PIECE_BYTES", 4096)
    columns = list(SAMPLE_LAYOUT.columns)
    rows = [[str(number), *[note] * (len(columns) - 1)] for number in range(2000)]
    write_file(tmp_path / name, to_csv_text([columns, *rows]))
    df = read_latest_files(spark, {"S": str(tmp_path)}, SAMPLE_LAYOUT)
    actual = df.select(spark_partition_id(), *columns).collect()
    assert to_multiset(row[1:] for row in actual) == to_multiset(rows)
    assert len({row[0] for row in actual}) > 1


def test_only_files_with_multiline_fields_are_unsplittable(spark, tmp_path):
    notes = {"plain": 'a, "b"', "broken": "a\nb"}
    rows = {
        name: [(name, str(n), note) for n in range(2000)]
        for name, note in notes.items()
    }
    schema = StructType.fromDDL("file string, number string, note string")
    for name in notes:
        write_file(
            tmp_path / f"{name} 100%.csv",
            "\ufeff" + to_csv_text([schema.names, *rows[name]]),
        )

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        assert (
            "broken" in find_unsplittable_files(spark, str(tmp_path)).first().file_path
        )
        actual = (
            read_csv(spark, str(tmp_path), schema)
            .select("*", spark_partition_id())
            .collect()
        )
    assert to_multiset(row[:3] for row in actual) == to_multiset(
        [*rows["plain"], *rows["broken"]]
    )
    partition_ids = {
        name: {row[3] for row in actual if row.file == name} for name in notes
    }
    assert len(partition_ids["broken"]) == 1 and len(partition_ids["plain"]) > 3


@pytest.mark.parametrize("delimiter", [",", "\t", "|"])
def test_splits_large_delimited_file_unless_it_has_multiline_fields(
    spark, tmp_path, delimiter
):
    def to_delimited_bytes(rows: list[tuple]) -> bytes:
        lines = (delimiter.join([key, f'"{note}"', ""]) for key, note, _ in rows)
        return "\r\n".join(
            [delimiter.join(["id", "_metadata", "blank"]), *lines]
        ).encode()

    single_line_rows = [(str(number), f"a{delimiter}b", "") for number in range(500)]
    multiline_rows = [(str(number), "two\nlines", "") for number in range(500)]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        (tmp_path / "plain.csv").write_bytes(to_delimited_bytes(single_line_rows))
        df = read_string_table(spark, str(tmp_path), delimiter)
        assert collect_multiset(df) == to_multiset(single_line_rows)
        assert df.selectExpr("spark_partition_id()").distinct().count() > 3

        (tmp_path / "broken.csv").write_bytes(to_delimited_bytes(multiline_rows))
        assert collect_multiset(
            read_string_table(spark, str(tmp_path), delimiter)
        ) == to_multiset(single_line_rows + multiline_rows)
