"""Read CSV files on the executors, using the same grammar as for CSV text stored in a column.

Rows are matched and split into cells with the pattern and expression from
:mod:`trialweave.functions.csv_text`, so a file yields the same records as its text would,
regardless of its name or size.

Large files are divided into chunks at line boundaries. A line may start inside a quoted cell, so
tasks first scan each chunk twice: assuming it starts outside quotes, and assuming it starts inside.
Combining the scan results in order gives the byte offset and number of each chunk's first row.
These define row-aligned splits that are read in parallel.
"""

import re
import sys
from codecs import BOM_UTF8
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    posexplode_outer,
    sequence,
    struct,
    when,
)

from trialweave.functions.base import quoted
from trialweave.functions.csv_text import (
    QUOTED_PREFIX_PATTERN,
    row_pattern,
    split_cells,
)
from trialweave.operators.joins import join_lookup
from trialweave.sources.filesystem import flat_map_files

# Pickle this module by value so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Chunk size. A task holds this many bytes of a file in memory, plus the rest of the last row.
PIECE_BYTES = 16 * 1024 * 1024

_HEADER_BYTES = 16 * 1024
_ROWS_PER_RUN = 5_000

_ROW = re.compile(row_pattern())
_QUOTED = re.compile(f'{QUOTED_PREFIX_PATTERN}"')

# Also matches a row whose quoted cell is truncated by the end of a partial read.
_OPEN_ROW = re.compile(row_pattern(closing=r'(?:"|\Z)'))

_STRETCH = ["_start", "_end", "_number"]
_READING = pa.struct(
    {
        "offset": pa.int64(),
        "rows": pa.int64(),
        "ends_open": pa.bool_(),
        "hidden": pa.int64(),
    }
)
_SURVEY = pa.struct({"outside": _READING, "inside": _READING, "closes": pa.bool_()})
_RUN = pa.struct({"number": pa.int64(), "rows": pa.list_(pa.string())})


def read_headers(files_df: DataFrame, location: str, output_col: str) -> DataFrame:
    """Add each file's header labels as ``output_col``, along with a ``read_error`` column."""
    headers_df = flat_map_files(
        files_df,
        location,
        pa.field(output_col, pa.string()),
        lambda f: [read_header_row(f)],
    )
    labels = when(col(output_col).isNotNull(), split_cells(output_col))
    return headers_df.withColumn(output_col, coalesce(labels, array()))


def read_records(files_df: DataFrame, location: str, output_col: str) -> DataFrame:
    """Return one row per CSV record, with ``record_number`` and ``cells`` in ``output_col``.

    ``files_df`` must have a ``size_bytes`` column, which is used to split large files. Invalid
    UTF-8 in a record is replaced with U+FFFD, and the file gets extra rows with ``read_error`` set.
    """
    splits_df = join_lookup(
        files_df, _split_large_files(files_df, location), [location]
    )
    batches_df = flat_map_files(
        splits_df, location, pa.field("_run", _RUN), read_stretch, _STRETCH
    )
    passthrough_cols = [*map(quoted, files_df.columns), "read_error"]
    rows_df = batches_df.select(
        *passthrough_cols,
        col("_run.number").alias("_number"),
        posexplode_outer("_run.rows").alias("_index", "_row"),
    )
    record_number = (col("_number") + col("_index")).alias("record_number")
    return rows_df.select(
        *passthrough_cols,
        struct(record_number, split_cells("_row").alias("cells")).alias(output_col),
    )


def read_header_row(file: BinaryIO) -> str | None:
    """Return the first row, or None if the file has no rows.

    Raises ``UnicodeDecodeError`` if the header is not UTF-8, as the file is then not considered text.
    """
    file.seek(0)
    data = b""
    while True:
        block = file.read(max(_HEADER_BYTES, len(data)))
        data += block
        text = data.removeprefix(BOM_UTF8).decode("latin-1")
        row_match = (_OPEN_ROW if block else _ROW).search(text)
        if not block or (row_match and row_match.end() < len(text)):
            return row_match and row_match[0].encode("latin-1").decode()


def survey_piece(file: BinaryIO, start: int, end: int) -> Iterator[dict]:
    """Scan the lines that start in a byte range for row boundaries.

    ``outside`` and ``inside`` hold the results for a chunk that starts outside or inside quotes.
    ``closes`` is true if the chunk would close a quoted cell opened in an earlier chunk.
    """
    file.seek(max(start - 1, 0))
    if start:
        start += len(file.readline(end - start + 1)) - 1
    data = file.read(max(end - start, 0))
    if data and not data.endswith(b"\n"):
        data += file.readline()
    if not start and data.startswith(BOM_UTF8):
        start = len(BOM_UTF8)
        data = data.removeprefix(BOM_UTF8)
    # Latin-1 decodes one character per byte, so string positions map directly to byte offsets.
    text = data.decode("latin-1")
    yield {
        "outside": _scan_row_boundaries(text, start, begun_earlier=0),
        "inside": _scan_row_boundaries('"' + text, start - 1, begun_earlier=1),
        "closes": bool(_QUOTED.match('"' + text)),
    }


def compute_csv_splits(
    chunk_scans: Sequence[dict],
) -> list[tuple[int, int | None, int]]:
    """Return ``(start, end, first row number)`` for each row-aligned split. The header is row 0."""
    last_closing_index = max(
        (index for index, scan in enumerate(chunk_scans) if scan["closes"]), default=0
    )
    starts = [0]
    first_row_numbers = [0]
    row_number = 0
    in_quotes = False
    for index, scan in enumerate(chunk_scans):
        boundaries = scan["inside" if in_quotes else "outside"]
        if row_number and boundaries["rows"]:
            starts.append(boundaries["offset"])
            first_row_numbers.append(row_number)
        # A quote that is never closed is literal text, so the lines after it count as rows.
        in_quotes = boundaries["ends_open"] and index < last_closing_index
        row_number += boundaries["rows"] + (0 if in_quotes else boundaries["hidden"])
    return list(zip(starts, [*starts[1:], None], first_row_numbers))


def read_stretch(
    file: BinaryIO, start: int | None, end: int | None, number: int | None
) -> Iterator[tuple[int, list[str]]]:
    """Yield ``(first record number, records)`` batches from a split (default: the whole file)."""
    read_header_row(file)
    file.seek(start or 0)
    data = file.read(-1 if end is None else end - start)
    if not start:
        data = data.removeprefix(BOM_UTF8)
    rows = islice(
        (row_match[0] for row_match in _ROW.finditer(data.decode(errors="replace"))),
        not start,
        None,
    )
    number = number or 1
    while batch := list(islice(rows, _ROWS_PER_RUN)):
        yield number, batch
        number += len(batch)
    # Validate the encoding last, so invalid UTF-8 raises only after all records are yielded.
    data.decode()


def _scan_row_boundaries(text: str, start: int, begun_earlier: int) -> dict:
    """Count the ``rows`` that start in ``text`` and those ``hidden`` by a final unclosed quote."""
    offset, count, row_match = None, 0, None
    for count, row_match in enumerate(_OPEN_ROW.finditer(text), 1 - begun_earlier):
        if count == 1:
            offset = start + row_match.start()
    ends_in_quotes = row_match is not None and row_match.end() == len(text)
    hidden_count = (
        sum(1 for _ in _ROW.finditer(row_match[0])) - 1 if ends_in_quotes else 0
    )
    return {
        "offset": offset,
        "rows": count,
        "ends_open": ends_in_quotes,
        "hidden": hidden_count,
    }


def _split_large_files(files_df: DataFrame, location: str) -> DataFrame:
    """Compute the splits of files larger than one chunk. An unreadable file gets a single split."""

    def build_splits(chunks: pa.Table) -> pa.Table:
        chunk_scans = chunks.sort_by("start")["survey"].to_pylist()
        splits = compute_csv_splits(chunk_scans) if all(chunk_scans) else [(0, None, 0)]
        columns = [pa.array(values, pa.int64()) for values in zip(*splits)]
        return pa.table([chunks["file"][: len(splits)], *columns], ["file", *_STRETCH])

    size = col("size_bytes")
    large_files = files_df.filter(size > PIECE_BYTES).groupBy(
        col(location).alias("file")
    )
    chunk_starts = sequence(lit(0).cast("long"), F.max(size) - 1, lit(PIECE_BYTES))
    chunks_df = large_files.agg(chunk_starts.alias("start")).withColumn(
        "start", explode("start")
    )
    chunks_df = chunks_df.withColumn("end", col("start") + PIECE_BYTES)
    return (
        flat_map_files(
            chunks_df,
            "file",
            pa.field("survey", _SURVEY),
            survey_piece,
            ["start", "end"],
        )
        .groupBy("file")
        .applyInArrow(build_splits, "file string, _start long, _end long, _number long")
        .withColumnRenamed("file", location)
    )
