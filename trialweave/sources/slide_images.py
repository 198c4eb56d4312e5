"""List the image share and parse whole-slide image headers.

The share is represented as a table with one row per file: an absolute ``file_path``,
``size_bytes``, ``modified_at`` and, unless read on demand, the leading bytes in ``head_bytes``.

Headers are decoded with column expressions that follow the TIFF layout: an offset to an image file
directory (IFD), whose tagged entries hold a value or its offset. Pixel data is never decoded.
"""

from collections.abc import Collection
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    format_string,
    get,
    least,
    lit,
    lpad,
    make_valid_utf8,
    reflect,
    regexp_extract_all,
    regexp_replace,
    reverse,
    rtrim,
    substr,
    substring,
    transform,
    trim,
    try_add,
    try_multiply,
    when,
)

from trialweave.functions.base import map_lookup
from trialweave.operators.joins import join_lookup
from trialweave.operators.sizing import repartition_for_parsing
from trialweave.sources.filesystem import crawl, flat_map_files
from trialweave.sources.image_heads import TYPE_WIDTHS, read_image_header

DESCRIPTION_TAG = 270
OBJECTIVE_POWER_KEY = "AppMag"

# Inventory placeholder for an image with no recorded magnification.
UNKNOWN_MAGNIFICATION = "Null"

# ``NAME.mrxs`` is only a preview image. Its metadata is in the sidecar file ``NAME/Slidedat.ini``.
_SPLIT_EXTENSION = ".mrxs"
_SIDE_FILE = r"(?i)/Slidedat\.ini\z"

# TIFF field types not decoded as unsigned integers. BYTE is treated as text because XMP uses it.
_TEXTS, _SIGNED = (1, 2), (6, 8, 9, 17)
_RATIONAL = 5
_UNDEFINED = 7
_SIGNED_RATIONAL = 10
_FLOAT = 11
_DOUBLE = 12


@dataclass(frozen=True)
class TiffFormat:
    """A TIFF variant, defined by its version number and the byte widths of counts and pointers."""

    version: int
    count_width: int
    pointer_width: int

    @property
    def entry_width(self) -> int:
        return 4 + 2 * self.pointer_width

    def directory(self) -> Column:
        """Return the offset of the first IFD, or null if the header is not in this format."""
        has_byte_order = substring("head_bytes", 1, 2).isin(b"II", b"MM")
        offset = _number(self.pointer_width, self.pointer_width)
        is_format = has_byte_order & (_number(2, 2) == self.version)
        return when(is_format & (offset >= 2 * self.pointer_width), offset)

    def entries(self, ifd_offset: Column) -> Column:
        """Return the offsets of an IFD's entries, or null if the IFD is truncated."""
        entry_count = least(
            _number(ifd_offset, self.count_width), F.length("head_bytes")
        )
        ifd_size = (
            self.count_width + entry_count * self.entry_width + self.pointer_width
        )
        first_entry_offset = ifd_offset + self.count_width
        offsets = transform(
            array_repeat(first_entry_offset, entry_count.cast("int")),
            lambda start, index: start + index * self.entry_width,
        )
        return when(ifd_offset <= F.length("head_bytes") - ifd_size, offsets)

    def text(self, entry_offset: Column) -> Column:
        """Return an entry's text without its NUL terminator, or null if the text is truncated."""
        length = _number(entry_offset + 4, self.pointer_width)
        start = self._start(entry_offset, length)
        text = rtrim(
            make_valid_utf8(_slice_header_bytes(start, length).cast("string")),
            lit("\0"),
        )
        return when(length - 1 <= F.length("head_bytes") - start, text)

    def value(self, entry_offset: Column, field_type: Column) -> Column:
        """Return an entry's text or space-separated numbers, or null if the value is truncated."""
        width = map_lookup(field_type.cast("int"), TYPE_WIDTHS)
        size = try_multiply(_number(entry_offset + 4, self.pointer_width), width)
        start = self._start(entry_offset, size)
        value_bytes = when(
            size <= F.length("head_bytes") - start, _slice_header_bytes(start, size)
        )
        numbers = transform(
            _split_hex_values(value_bytes, width),
            lambda x: _decode_tiff_value(x, field_type),
        )
        return when(field_type.isin(*_TEXTS), self.text(entry_offset)).otherwise(
            array_join(numbers, " ")
        )

    def _start(self, entry_offset: Column, size: Column) -> Column:
        """Return a value's offset: inline if it fits in the entry, else the entry's pointer."""
        field_offset = entry_offset + 4 + self.pointer_width
        return when(size <= self.pointer_width, field_offset).otherwise(
            _number(field_offset, self.pointer_width)
        )


CLASSIC_TIFF = TiffFormat(version=42, count_width=2, pointer_width=4)
BIG_TIFF = TiffFormat(version=43, count_width=8, pointer_width=8)


def read_image_share(spark: SparkSession, mount: str) -> DataFrame:
    """List the files on the share at ``mount``. No file is opened until a job needs its header."""
    files_df = crawl(spark, mount)
    return files_df.select(
        col("location").alias("file_path"), "size_bytes", "modified_at"
    )


def with_header_bytes(
    files: DataFrame, tags: Collection[int] | None = None
) -> DataFrame:
    """Add ``head_bytes`` if the column is missing, and repartition the files for parsing.

    When a TIFF has to be opened, only ``tags`` are fetched (all tags by default). ``head_bytes``
    is null for files that cannot be opened.
    """
    if "head_bytes" in files.columns:
        return repartition_for_parsing(files, "file_path")
    header_field = pa.field("head_bytes", pa.binary())
    return flat_map_files(
        files, "file_path", header_field, lambda f: [read_image_header(f, tags)]
    ).drop("read_error")


def find_sidecar_files(images_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the sidecar files in ``catalog`` for the given images, each with its ``image_path``.

    Sidecars are matched by name alone (case-insensitive), avoiding per-image filesystem calls.
    """
    sidecars_df = catalog.filter(col("file_path").rlike(_SIDE_FILE))
    image_path = regexp_replace("file_path", _SIDE_FILE, _SPLIT_EXTENSION)
    mrxs_df = images_df.filter(col("file_path").endswith(_SPLIT_EXTENSION))
    image_paths_df = mrxs_df.select(col("file_path").alias("image_path"))
    return join_lookup(
        sidecars_df.withColumn("image_path", image_path),
        image_paths_df,
        ["image_path"],
        "left_semi",
    )


def get_entry_tag(entry_offset: Column) -> Column:
    """Return the tag number of the IFD entry at ``entry_offset``."""
    return _number(entry_offset, 2)


def get_entry_type(entry_offset: Column) -> Column:
    """Return the field type of the IFD entry at ``entry_offset``."""
    return _number(entry_offset + 2, 2)


def with_magnification(files: DataFrame) -> DataFrame:
    """Replace ``head_bytes`` with the parsed ``max_magnification`` and the parse ``outcome``.

    The outcome is ``found``, ``absent`` (not in a valid classic TIFF header) or ``unreadable``.
    """
    decoded_df = with_header_bytes(files, [DESCRIPTION_TAG])
    for name, expr in _build_magnification_columns().items():
        decoded_df = decoded_df.withColumn(name, expr)
    passthrough_columns = [name for name in files.columns if name != "head_bytes"]
    return decoded_df.select(*passthrough_columns, "max_magnification", "outcome")


@cache
def _build_magnification_columns() -> dict[str, Column]:
    """Build the column expressions in dependency order. Cached because they are large."""
    entries = col("_entries")
    entry = col("_entry")
    objective_power = col("_power")
    description_entries = F.filter(
        entries, lambda offset: get_entry_tag(offset) == DESCRIPTION_TAG
    )
    power_pattern = lit(rf"(?:\A|\|) *{OBJECTIVE_POWER_KEY} *=([^|]*)")
    is_readable = entries.isNotNull() & (entry.isNull() | col("_text").isNotNull())
    outcome = (
        when(objective_power.isNotNull(), "found")
        .when(is_readable, "absent")
        .otherwise("unreadable")
    )
    return {
        "_directory": CLASSIC_TIFF.directory(),
        "_entries": CLASSIC_TIFF.entries(col("_directory")),
        "_entry": get(description_entries, 0),
        "_text": CLASSIC_TIFF.text(entry),
        "_power": trim(get(regexp_extract_all("_text", power_pattern), 0)),
        "max_magnification": coalesce(
            concat(objective_power, lit("x")), lit(UNKNOWN_MAGNIFICATION)
        ),
        "outcome": outcome,
    }


def _slice_header_bytes(offset: Column | int, length: Column | int) -> Column:
    start = try_add(lit(offset).try_cast("int"), lit(1))
    return substring("head_bytes", start, lit(length).try_cast("int"))


def _number(offset: Column | int, width: int) -> Column:
    """Read an unsigned integer of ``width`` bytes at ``offset``, in the header's byte order."""
    hex_digits = F.hex(_slice_header_bytes(offset, width))
    reversed_groups = "".join(f"${group}" for group in range(width, 0, -1))
    big_endian_hex = when(
        _is_little_endian(), regexp_replace(hex_digits, "(..)" * width, reversed_groups)
    )
    return conv(big_endian_hex.otherwise(hex_digits), 16, 10).try_cast("bigint")


def _is_little_endian() -> Column:
    return substring("head_bytes", 1, 2) == b"II"


def _split_hex_values(data: Column, width: Column) -> Column:
    """Split ``data`` into values of ``width`` bytes, each as a big-endian hex string."""
    value_pattern = format_string("(.{%d})", 2 * width)
    reversed_hex = regexp_replace(reverse(F.hex(data)), "(.)(.)", "$2$1")
    swapped_values = when(
        _is_little_endian(), reverse(regexp_extract_all(reversed_hex, value_pattern))
    )
    return swapped_values.otherwise(regexp_extract_all(F.hex(data), value_pattern))


def _decode_tiff_value(hex_digits: Column, field_type: Column) -> Column:
    """Decode one hex-encoded value of the given TIFF field type to a string."""

    def decode_unsigned(hex_value: Column) -> Column:
        return conv(hex_value, 16, 10)

    def decode_signed(hex_value: Column) -> Column:
        return conv(
            when(hex_value >= "8", lpad(hex_value, 16, "F")).otherwise(hex_value),
            16,
            -10,
        )

    def decode_float(java_class: str, bits_type: str) -> Column:
        method = lit(f"{bits_type}BitsTo{java_class}")
        return reflect(
            lit(f"java.lang.{java_class}"),
            method,
            decode_signed(hex_digits).cast(bits_type),
        )

    # A little-endian rational is byte-swapped as a single value, so its numerator comes second.
    starts = (
        when(_is_little_endian(), 10 - start).otherwise(start) for start in (1, 9)
    )
    rational_parts = [substr(hex_digits, start, lit(8)) for start in starts]
    return (
        when(field_type.isin(*_SIGNED), decode_signed(hex_digits))
        .when(
            field_type == _RATIONAL,
            concat_ws("/", *map(decode_unsigned, rational_parts)),
        )
        .when(
            field_type == _SIGNED_RATIONAL,
            concat_ws("/", *map(decode_signed, rational_parts)),
        )
        .when(field_type == _FLOAT, decode_float("Float", "int"))
        .when(field_type == _DOUBLE, decode_float("Double", "long"))
        .when(field_type == _UNDEFINED, hex_digits)
        .otherwise(decode_unsigned(hex_digits))
    )
