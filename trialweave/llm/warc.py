"""Read and write web archives (WARC), including revisit records and segmented records.

I/O goes through Spark's built-in file sources, so archives can be stored on any file system that
Spark supports, and failed or retried tasks leave no partial or duplicate files.
"""

import uuid
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    create_map,
    element_at,
    explode,
    explode_outer,
    get,
    least,
    length,
    lit,
    lower,
    map_entries,
    map_from_entries,
    min_by,
    octet_length,
    regexp_replace,
    regexp_substr,
    sequence,
    sha2,
    sort_array,
    struct,
    when,
)

from trialweave import folders
from trialweave.llm.batches import SLICE_BYTES, map_texts, slices
from trialweave.llm.expressions import let, null_to_empty
from trialweave.llm.warc_format import (
    BLANK_LINE,
    RESPONSE_HEAD,
    build_chunked_response,
    format_record,
    parse_records,
    decode_response_payload,
)
from trialweave.operators.joins import join_lookup
from trialweave.session import session_settings
from trialweave.sources.filesystem import rename_each
from trialweave.workspace import materialize

# A segment plus its headers must stay under the 16 MiB limit of ``_RecordWriter.members``.
MAX_SEGMENT_BYTES = 8 * 1024 * 1024

# Record boundaries can only be found by reading sequentially, so files must not be split.
_NEVER_SPLIT = {
    "spark.sql.files.maxPartitionBytes": "1p",
    "spark.sql.files.openCostInBytes": "1p",
}

# Records with more copies than this are exploded in batches that are distributed across tasks.
_COPIES_PER_STEP = 65_536

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORDS = "file string, headers map<string, string>, block binary, problem string"
_RECORD_TYPES = {
    "file": pa.string(),
    "headers": pa.map_(pa.string(), pa.string()),
    "block": pa.binary(),
    "problem": pa.string(),
}


def write_archives(
    pages: DataFrame,
    location: str,
    capture_date: date,
    *,
    segment_bytes: int = 16 * 1024,
    chunk_bytes: int = 4 * 1024,
    min_revisit_bytes: int = 100,
    records_per_file: int = 100_000,
) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to a new directory of archives.

    Output files end in ``.warc.gz`` and contain one gzip member per record. The payload is the
    UTF-8 encoded HTML. Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with
    the lowest id gets a response record, and the others get revisit records that refer to it. A
    response longer than ``segment_bytes`` is split into continuation records, which may span files.

    Null HTML is treated as empty. A null id or URL omits the corresponding header, and null ids
    sort last. Rows tied for the lowest id are all written as responses. Control characters, spaces
    and non-ASCII characters in URLs are percent-encoded. An empty input produces an archive with no
    records. Extra columns are ignored.
    """
    if not 0 < segment_bytes <= MAX_SEGMENT_BYTES:
        raise ValueError(f"segment_bytes must be between 1 and {MAX_SEGMENT_BYTES}.")
    payload = null_to_empty("html").cast("binary")
    pages = pages.select("page_id", "url", sha2(payload, 256), payload)
    pages = pages.toDF("page_id", "url", "digest", "payload")
    originals = (
        pages.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .drop("copies")
    )
    writer = _RecordWriter(
        f"{capture_date:%Y-%m-%dT%H:%M:%S}Z", segment_bytes, chunk_bytes
    )
    (
        join_lookup(pages, materialize(originals), ["digest"])
        .mapInArrow(writer.members, "member binary")
        .select(col("member").cast("string"))
        .write.option("maxRecordsPerFile", records_per_file)
        .text(location, compression="none", lineSep="\0")
    )
    _add_archive_extension(pages.sparkSession, location)


def read_records(spark: SparkSession, location: str) -> DataFrame:
    """Read the raw records of all ``.warc.gz`` and ``.warc`` files under ``location``.

    The columns are ``file``, ``headers`` (keyed by lowercase name), ``block`` and ``problem``,
    which is null for a valid record. Files are streamed, so they can be of any size.
    """
    return _parse_and_materialize(spark, location, lambda records: records)


def reassemble_records(segments: DataFrame) -> DataFrame:
    """Reassemble records from their ``segments`` and add a segment count column.

    Duplicate segments are first aggregated to a count, so a group holds at most one record's data,
    but each copy of a first segment still produces an output row. A record that cannot be fully
    reassembled keeps its available data, with ``problem`` set to ``missing_segment``,
    ``conflicting_segments`` or ``wrong_total_length``.
    """
    return _explode_copies(_deduplicate_records(segments))


def read_archives(
    spark: SparkSession, location: str, *, payloads: bool = True
) -> DataFrame:
    """Read one row per reassembled record under ``location``, decoding response payloads.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to_record``,
    ``segments``, ``payload_bytes``, ``payload_digest`` (hex SHA-256), ``file``, ``problem`` and,
    if ``payloads`` is set, ``payload``. In addition to the values from :func:`reassemble_records`,
    ``problem`` can be ``broken_framing`` or ``wrong_digest``. Only responses have a payload; see
    :func:`resolve_revisits`.

    Each file is parsed once. Unsegmented records are decoded map-side, so only segments are
    shuffled. A segmented record is decoded once, regardless of how many duplicates it has.
    """
    is_segment = _header("segment-number").isNotNull() | _header("type").eqNullSafe(
        "continuation"
    )
    drop_cols = [] if payloads else ["payload"]
    segment = col("segment")

    def decode_unsegmented(records: DataFrame) -> DataFrame:
        segment_cols = {
            "segment": when(is_segment, struct(*records.columns)),
            "headers": when(~is_segment, col("headers")),
            "segments": lit(1),
        }
        return _decode_records(records.withColumns(segment_cols), "segment").drop(
            *drop_cols
        )

    parsed = _parse_and_materialize(spark, location, decode_unsegmented)
    reassembled = _deduplicate_records(
        parsed.filter(segment.isNotNull()).select("segment.*")
    )
    reassembled = _explode_copies(
        _decode_records(reassembled, "copies").drop(*drop_cols)
    )
    return parsed.filter(segment.isNull()).drop("segment").unionByName(reassembled)


def resolve_revisits(captures: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, adding that page id as ``refers_to``.

    ``captures`` is the output of :func:`read_archives`. It is materialized first, so omit the
    payload unless it is needed. A revisit whose response is missing has ``problem`` set to
    ``no_original``.
    """
    captures = materialize(captures)
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = (
        captures.filter(col("record_type") == "response")
        .groupBy(col("record_id").alias("refers_to_record"))
        .agg(F.min(struct("problem", "page_id", *columns)).alias("original"))
    )
    original = col("original")
    inherited_problem = when(original.isNull(), "no_original").otherwise(
        original.problem
    )
    revisits = join_lookup(
        captures.filter(is_revisit), originals, ["refers_to_record"]
    ).withColumns(
        {
            **{name: original[name] for name in columns},
            "refers_to": original.page_id,
            "problem": coalesce("problem", inherited_problem),
        }
    )
    return captures.filter(~is_revisit).unionByName(revisits.drop("original"), True)


def _deduplicate_records(segments: DataFrame) -> DataFrame:
    """Reassemble segments into distinct records, with each one's duplicate count as ``copies``."""
    parts = col("parts")
    last_part = element_at("parts", -1)
    is_contiguous = parts.number.eqNullSafe(
        sequence(lit(1).cast("long"), F.size(parts))
    )
    problem = (
        when(
            F.size(array_distinct(parts.number)) < F.size(parts), "conflicting_segments"
        )
        .when(~is_contiguous | last_part.total.isNull(), "missing_segment")
        .when(octet_length("block") != last_part.total, "wrong_total_length")
    )
    fallback_headers = create_map(lit("warc-record-id"), "origin")
    return (
        _group_segments_by_origin(segments)
        .withColumn("block", concat_ws("", parts.block.cast("array<string>")))
        .withColumn("head", explode_outer("heads"))
        .select(
            "file",
            coalesce(map_from_entries("head.fields"), fallback_headers).alias(
                "headers"
            ),
            col("block").cast("binary"),
            coalesce("problem", problem).alias("problem"),
            F.size(parts).alias("segments"),
            coalesce("head.copies", lit(1)).alias("copies"),
        )
    )


def _group_segments_by_origin(segments: DataFrame) -> DataFrame:
    """Collect each ``origin``'s sorted distinct ``parts`` and first-segment headers (``heads``)."""
    segment_number = _header("segment-number").try_cast("long")
    # A segment with neither an origin id nor a record id is grouped by its own content hash.
    origin = coalesce(
        _header("segment-origin-id"), _header("record-id"), sha2("block", 256)
    )
    distinct_segments = segments.groupBy(
        origin.alias("origin"),
        segment_number.alias("number"),
        _header("segment-total-length").try_cast("long").alias("total"),
        when(segment_number == 1, map_entries("headers")).alias("fields"),
        "block",
    ).agg(
        count("*").alias("copies"),
        *[F.min(name).alias(name) for name in ("file", "problem")],
    )

    def drop_adjacent_duplicates(sorted_parts: Column) -> Column:
        return F.filter(
            sorted_parts, lambda part, i: ~part.eqNullSafe(get(sorted_parts, i - 1))
        )

    head = when(col("number") == 1, struct("fields", "copies"))
    groups = distinct_segments.groupBy("origin").agg(
        collect_list(head).alias("heads"),
        sort_array(collect_list(struct("number", "total", "block"))).alias("parts"),
        min_by("file", "number").alias("file"),
        F.min("problem").alias("problem"),
    )
    return groups.withColumn("parts", let(col("parts"), drop_adjacent_duplicates))


def _explode_copies(records: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, shuffling only heavily duplicated rows, once per batch.

    The input is materialized first so that the two union branches don't each shuffle all segments.
    """
    records = materialize(records)
    copies = col("copies")
    batch_size = lit(_COPIES_PER_STEP)
    num_partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    batched_records = (
        records.filter(copies > batch_size)
        .withColumn("done", explode(sequence(lit(0), copies - 1, batch_size)))
        .repartition(num_partitions, "file", "done")
        .withColumn("copies", least(batch_size, copies - col("done")))
        .drop("done")
    )
    return (
        records.filter(copies <= batch_size)
        .union(batched_records)
        .withColumn("copy", explode(sequence(lit(1), copies)))
        .drop("copies", "copy")
    )


@dataclass(frozen=True)
class _RecordWriter:
    timestamp: str
    segment_bytes: int
    chunk_bytes: int

    def members(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compress each record into a gzip member, omitting the member's last byte.

        That byte is the most significant byte of the uncompressed size, which is zero below 16 MiB.
        Spark's text writer always appends a line separator, so a NUL separator restores it.
        """
        for batch in batches:
            for row_slice in slices(batch["payload"]):
                records = (
                    r
                    for page in batch[row_slice].to_pylist()
                    for r in self.records(**page)
                )
                members = [_gzip(record) for record in records]
                if any(member[-1] for member in members):
                    raise ValueError("A URL is too long for the headers of a record.")
                yield pa.record_batch([[member[:-1] for member in members]], ["member"])

    def records(
        self,
        page_id: int | None,
        url: str | None,
        digest: str,
        payload: bytes,
        original: int | None,
    ) -> Iterator[bytes]:
        """Yield a page's revisit record, or its response record and any continuation records."""
        # Revisits never refer to a page without an id, so its URL can distinguish it from duplicates.
        page_key = f"<{url}>" if page_id is None else page_id
        record_id = _record_id(page_key, digest)
        common_headers = {
            "WARC-Date": self.timestamp,
            "WARC-Target-URI": url and quote(url, punctuation),
        }
        response_headers = {
            "WARC-Type": "response",
            "WARC-Record-ID": record_id,
            **common_headers,
            "WARC-Page-ID": page_id,
            "WARC-Payload-Digest": f"sha256:{digest}",
            "Content-Type": "application/http; msgtype=response",
        }
        if original not in (None, page_id):
            revisit_headers = {
                "WARC-Type": "revisit",
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": _record_id(original, digest),
            }
            yield format_record(response_headers | revisit_headers, RESPONSE_HEAD)
            return
        block = build_chunked_response(payload, self.chunk_bytes)
        size = self.segment_bytes
        response_headers["WARC-Segment-Number"] = 1 if len(block) > size else None
        yield format_record(response_headers, block[:size])
        for segment_number, start in enumerate(range(size, len(block), size), 2):
            continuation_headers = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _record_id(page_key, digest, segment_number),
                **common_headers,
                "WARC-Segment-Origin-ID": record_id,
                "WARC-Segment-Number": segment_number,
                "WARC-Segment-Total-Length": (
                    len(block) if start + size >= len(block) else None
                ),
            }
            yield format_record(continuation_headers, block[start : start + size])


def _record_id(page_key: int | str, digest: str, segment: int = 1) -> str:
    """Build a deterministic id, so a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_key}/{digest}/{segment}').urn}>"


def _gzip(record: bytes) -> bytes:
    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=16 + zlib.MAX_WBITS)
    return compressor.compress(record) + compressor.flush()


def _header(name: str) -> Column:
    return col("headers")[f"warc-{name}"]


def _add_archive_extension(spark: SparkSession, location: str) -> None:
    """Rename the output files to ``.warc.gz``, since Spark's writer cannot set the extension."""
    output_files = spark.read.load(
        folders.literally(location), "binaryFile", pathGlobFilter="*.txt"
    )
    renames = output_files.select("path", regexp_replace("path", r"\.txt$", ".warc.gz"))
    # Executors return only files that need Spark's own connector; rename those on the driver.
    for old_path, new_path in rename_each(renames).toLocalIterator():
        fs, hadoop_path = folders.resolve_hadoop_path(spark, old_path)
        if not fs.rename(hadoop_path, folders.resolve_hadoop_path(spark, new_path)[1]):
            raise OSError(f"Could not give {old_path} its final name.")


def _parse_and_materialize(
    spark: SparkSession, location: str, keep: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Parse records, apply ``keep`` and materialize. Each file is read in order by one task."""
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    fragments = reader.text(location, lineSep=BLANK_LINE.decode())
    fragments = fragments.select("_metadata.file_path", col("value").cast("binary"))
    with session_settings(spark, _NEVER_SPLIT):
        return materialize(keep(fragments.mapInArrow(_parse_files, _RECORDS)))


def _decode_records(records: DataFrame, *extra_cols: str) -> DataFrame:
    is_response = (_header("type") == "response") & col("problem").isNull()
    is_http = lower(col("headers")["content-type"]).startswith("application/http")
    decoded = map_texts(
        when(is_response & is_http, col("block")), _decode_payloads, "binary"
    )
    payload = when(is_http, decoded).when(is_response, col("block"))
    sha256_pattern = lit("(?<=^sha256:)[0-9a-f]{64}$")
    expected_digest = regexp_substr(lower(_header("payload-digest")), sha256_pattern)
    problem = (
        when(is_response & col("payload").isNull(), "broken_framing")
        .when(expected_digest != col("payload_digest"), "wrong_digest")
        .otherwise(col("problem"))
    )
    return (
        records.withColumn("payload", payload)
        .withColumn("payload_digest", sha2("payload", 256))
        .select(
            _header("record-id").alias("record_id"),
            _header("type").alias("record_type"),
            _header("page-id").try_cast("long").alias("page_id"),
            _header("target-uri").alias("url"),
            _header("refers-to").alias("refers_to_record"),
            "segments",
            length("payload").cast("long").alias("payload_bytes"),
            *["payload_digest", "file"],
            problem.alias("problem"),
            *["payload", *extra_cols],
        )
    )


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_batch(records: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(
            pa.array(records, pa.struct(_RECORD_TYPES))
        )

    chunks = (batch[row_slice] for batch in batches for row_slice in slices(batch[1]))
    rows = (
        row
        for chunk in chunks
        for row in zip(chunk[0].to_pylist(), chunk[1].to_pylist())
    )
    buffer, buffer_bytes = [], 0
    for file, file_rows in groupby(rows, itemgetter(0)):
        for headers, block, problem in parse_records(
            fragment for _, fragment in file_rows
        ):
            buffer.append((file, list(headers.items()), block, problem))
            buffer_bytes += len(block) + 100 * (1 + len(headers))
            if buffer_bytes > SLICE_BYTES:
                yield to_batch(buffer)
                buffer, buffer_bytes = [], 0
    yield to_batch(buffer)


def _decode_payloads(responses: pa.Array) -> pa.Array:
    decoded = (
        None if raw is None else decode_response_payload(raw)
        for raw in responses.to_pylist()
    )
    return pa.array(decoded, pa.binary())
