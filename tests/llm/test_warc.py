"""Tests for reading and writing WARC archives. The corrupt records are synthetic."""

import gzip
import hashlib
import zlib
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    PAGES_SCHEMA,
    assert_leading_columns_match_sql,
    create_df,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import (
    to_multiset,
    get_physical_plan,
    collect_multiset,
    get_sample_tables_dir,
)
from trialweave.llm import jobs, sql, warc
from trialweave.llm.warc import (
    read_archives,
    read_records,
    resolve_revisits,
    write_archives,
)
from trialweave.llm.warc_format import (
    BLANK_LINE,
    build_chunked_response,
    format_record,
    parse_records,
    decode_response_payload,
)
from trialweave.session import session_settings
from trialweave.workspace import materialize

CHUNKED_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: gzip, Chunked\r\n\r\n"
RECORD_LIKE_PAYLOAD = "\r\n\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n0\r\n\r\n\r"

edge_case_bytes = st.lists(
    st.sampled_from([b"\r", b"\n", b"\r\n", b"WARC/1.1\r\n", b"0", b"\xff"])
)


@given(st.lists(edge_case_bytes.map(b"".join)), st.integers(1, 9))
def test_payloads_round_trip_through_warc_and_chunked_encoding(payloads, chunk_bytes):
    archive = b"".join(
        format_record({"WARC-Type": "resource"}, payload) for payload in payloads
    )
    records = list(parse_records(archive.split(BLANK_LINE)))
    assert [record[1:] for record in records] == [
        (payload, None) for payload in payloads
    ]
    assert [
        decode_response_payload(build_chunked_response(payload, chunk_bytes))
        for payload in payloads
    ] == payloads


@pytest.mark.parametrize(
    ("response", "payload"),
    [
        (
            CHUNKED_RESPONSE_HEADER
            + b"A;note=1\r\n0123456789\r\n1\r\n!\r\n0\r\nAge: 0\r\n\r\n",
            b"0123456789!",
        ),
        (b"HTTP/1.0 200 OK\n\n3\r\nabc", b"3\r\nabc"),
        (CHUNKED_RESPONSE_HEADER + b"5\r\nabc\r\n0\r\n\r\n", None),
        (CHUNKED_RESPONSE_HEADER + b"3\r\nabc\r\n", None),
        (CHUNKED_RESPONSE_HEADER + b"xyz\r\n", None),
        (b"HTTP/1.1 200 OK", None),
    ],
)
def test_decodes_transfer_encoding(response, payload):
    assert decode_response_payload(response) == payload


def test_reassembles_pages_from_segments_across_files(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, RECORD_LIKE_PAYLOAD * 9, prose(1, 2000), "é" * 999]
    pages = [
        (page_id, f"http://a.example/{page_id}", text)
        for page_id, text in enumerate(texts)
    ]
    size_options = {"segment_bytes": 101, "chunk_bytes": 7, "records_per_file": 20}
    write_archives(
        create_df(spark, pages, PAGES_SCHEMA),
        f"{tmp_path}/out",
        date(2024, 2, 1),
        **size_options,
    )

    captures_df = read_archives(spark, f"{tmp_path}/out")
    expected = [
        (page_id, url, (html or "").encode(), None) for page_id, url, html in pages
    ]
    assert collect_multiset(
        captures_df, "page_id", "url", "payload", "problem"
    ) == to_multiset(expected)
    assert captures_df.filter("segments > 100").count() == 1

    for file in (tmp_path / "out").glob("part-*"):
        assert file.name.endswith(".warc.gz")
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            assert (
                len(
                    list(
                        parse_records(
                            decompressor.decompress(remaining).split(BLANK_LINE)
                        )
                    )
                )
                == 1
            )
            assert decompressor.eof
            remaining = decompressor.unused_data


def test_reports_corruption_per_record(spark, tmp_path):
    def make_record(
        record_id: str,
        block: bytes,
        segment_number: int | None = 1,
        **extra_headers: str,
    ) -> bytes:
        headers = {
            "WARC-Type": "response",
            "WARC-Record-ID": record_id,
            "WARC-Segment-Number": segment_number,
        }
        return format_record(
            headers | {k.replace("_", "-"): v for k, v in extra_headers.items()}, block
        )

    def make_continuation(
        origin_id: str,
        block: bytes,
        segment_number: int,
        total_length: int | None = None,
    ) -> bytes:
        headers = {"WARC-Type": "continuation", "WARC-Segment-Origin-ID": origin_id}
        segment_headers = {
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": total_length,
        }
        return format_record(headers | segment_headers, block)

    continuations = [
        make_continuation("sound", b"%x" % n, n, 11 if n == 11 else None)
        for n in range(11, 1, -1)
    ]
    compressed_records = [
        *continuations,
        *[
            make_record("gap", b"a"),
            make_continuation("gap", b"c", 3, 2),
            make_record("unfinished", b"a"),
        ],
        *[
            make_record("short", b"a"),
            make_continuation("short", b"b", 2, 3),
            make_continuation("headless", b"b", 2, 2),
        ],
        *[
            make_record("torn", b"a"),
            make_continuation("torn", b"b", 2, 2),
            make_continuation("torn", b"c", 2, 2),
        ],
    ]
    uncompressed_records = [
        *[make_record("sound", b"\xff"), continuations[3], b"stray bytes\r\n\r\n"],
        make_record(
            "framing",
            CHUNKED_RESPONSE_HEADER + b"9\r\nab",
            None,
            Content_Type="application/http",
        ),
        make_record(
            "altered",
            b"a",
            None,
            WARC_Payload_Digest=f"sha256:{hashlib.sha256().hexdigest()}",
        ),
        make_record(
            "lonely", b"", None, WARC_Type="revisit", WARC_Refers_To="elsewhere"
        ),
        make_record("cut", b"0123456789", None)[:-9],
    ]
    (tmp_path / "one.warc.gz").write_bytes(gzip.compress(b"".join(compressed_records)))
    (tmp_path / "two.warc").write_bytes(b"".join(uncompressed_records))

    captures_df = resolve_revisits(read_archives(spark, str(tmp_path)), ["payload"])
    assert collect_multiset(
        captures_df, "record_id", "problem", "payload"
    ) == to_multiset(
        [
            ("sound", None, b"\xff23456789ab"),
            *[
                (record_id, "missing_segment", None)
                for record_id in ("gap", "unfinished", "headless")
            ],
            ("short", "wrong_total_length", None),
            ("torn", "conflicting_segments", None),
            (None, "not_a_record", None),
            ("framing", "broken_framing", None),
            ("altered", "wrong_digest", b"a"),
            ("lonely", "no_original", None),
            ("cut", "truncated", None),
        ]
    )


def test_reads_uncompressed_files_of_any_size_without_splitting(spark, tmp_path):
    long_blocks = [RECORD_LIKE_PAYLOAD.encode() * 99, b"", bytes(range(256)) * 20_000]
    blocks_by_file = {
        "small": [b"a"],
        "large 100%": long_blocks,
        "other": long_blocks[::-1],
    }
    for name, blocks in blocks_by_file.items():
        (tmp_path / f"{name}.warc").write_bytes(
            b"".join(format_record({}, b) for b in blocks)
        )

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        actual = collect_multiset(
            read_records(spark, str(tmp_path)), "block", "problem"
        )
    assert actual == to_multiset(
        (block, None) for blocks in blocks_by_file.values() for block in blocks
    )


def test_revisits_match_reference_sql(spark, tmp_path, as_at_scale):
    texts = [*EDGE_CASE_TEXTS, "x" * 99, "é" * 50, prose(1, 300_000), prose(2)] * 2 + [
        prose(2)
    ] * 40
    pages_df = create_df(
        spark, [(9 - n, None, text) for n, text in enumerate(texts)], PAGES_SCHEMA
    )
    for tables in (
        write_corpus(tmp_path, pages=pages_df),
        get_sample_tables_dir("sf0.01"),
    ):
        result_df = jobs.archive_round_trip(spark, tables)
        assert_leading_columns_match_sql(result_df, sql.ARCHIVED_PAYLOADS, tables)
        assert result_df.filter("problem IS NOT NULL").isEmpty()


def test_revisits_match_brute_force_and_archives_are_scanned_once(
    spark, tmp_path, monkeypatch
):
    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    texts = [None, "", "x" * 99, "é" * 50, prose(1), prose(2, 9000)]
    plans = []
    monkeypatch.setattr(warc, "materialize", materialize_spy)
    pages = [
        (n * 37 % 101, None, texts[n * n % 11 % 6] if n % 9 else prose(n))
        for n in range(101)
    ]
    first_id_by_payload, expected = {}, []
    for page_id, _, html in sorted(pages, key=lambda page: page[0]):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *type_and_reference,
            )
        )

    tables = write_corpus(tmp_path, pages=create_df(spark, pages, PAGES_SCHEMA))
    result_df = jobs.archive_round_trip(spark, tables)
    assert collect_multiset(result_df.drop("segments", "problem")) == to_multiset(
        expected
    )
    assert "".join([*plans, get_physical_plan(result_df)]).count("FileScan text") == 1


def test_renames_output_files_when_executors_cannot_access_them(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "rename_each", lambda moves: moves)
    write_archives(
        create_df(spark, [(1, None, "a")], PAGES_SCHEMA),
        f"{tmp_path}/out",
        date(2024, 2, 1),
    )
    assert len(list(tmp_path.glob("out/part-*.warc.gz"))) == 1


def test_preserves_duplicates_of_segmented_records(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "_COPIES_PER_STEP", 16)
    rows = [
        (n, "http://a.example/", prose(n))
        for n in (1, 15, 16, 17, 100)
        for _ in range(n)
    ]
    rows += [(100, "http://b.example/", prose(100))] * 3
    pages_df = create_df(spark, rows, PAGES_SCHEMA)
    write_archives(pages_df, f"{tmp_path}/out", date(2024, 2, 1), segment_bytes=200)

    captures_df = read_archives(spark, f"{tmp_path}/out").filter(
        "segments > 1 AND problem IS NULL"
    )
    expected = [(page_id, url, html.encode()) for page_id, url, html in rows]
    assert collect_multiset(captures_df, "page_id", "url", "payload") == to_multiset(
        expected
    )


def test_distributes_duplicate_records_across_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "_COPIES_PER_STEP", 10)
    pages_df = create_df(
        spark, [(1, "http://a.example/", prose(1))] * 995, PAGES_SCHEMA
    )
    write_archives(pages_df, f"{tmp_path}/out", date(2024, 2, 1), segment_bytes=200)

    records_df = warc.reassemble_records(read_records(spark, f"{tmp_path}/out"))
    for df in (records_df, read_archives(spark, f"{tmp_path}/out")):
        partition_counts = collect_multiset(
            df.filter("problem IS NULL").select(spark_partition_id())
        )
        assert (
            partition_counts.total() == 995 and max(partition_counts.values()) < 995 / 3
        )


def test_duplicate_payloads_with_null_page_ids_get_distinct_record_ids(spark, tmp_path):
    pages_df = create_df(
        spark,
        [(None, f"http://a.example/{n}", prose(1)) for n in range(30)],
        PAGES_SCHEMA,
    )
    write_archives(pages_df, f"{tmp_path}/out", date(2024, 2, 1), segment_bytes=200)
    captures_df = read_archives(spark, f"{tmp_path}/out").filter("problem IS NULL")
    assert captures_df.select("record_id").distinct().count() == 30


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark, tmp_path):
    rows = [
        (page_id, "x://a\r\nWARC-Type: é", prose(1, 9000))
        for page_id in (1, 1, 2, 2, None)
    ]
    pages_df = with_conflicting_columns(create_df(spark, rows, PAGES_SCHEMA))
    result_df = jobs.archive_round_trip(spark, write_corpus(tmp_path, pages=pages_df))
    expected = [(1, "response", None, None), (2, "revisit", 1, None)] * 2
    expected.append((None, "revisit", 1, None))
    assert collect_multiset(
        result_df, "page_id", "record_type", "refers_to", "problem"
    ) == to_multiset(expected)
    assert jobs.archive_round_trip(
        spark, write_corpus(tmp_path, pages=pages_df.limit(0))
    ).isEmpty()
