"""Read image file headers without loading pixel data."""

import io
import re
import sqlite3
import struct
import sys
from collections.abc import Collection
from contextlib import closing
from pathlib import Path
from typing import BinaryIO

from pyspark import cloudpickle

# Pickle this module by value so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Size in bytes of each TIFF field type.
TYPE_WIDTHS = {
    **dict.fromkeys((1, 2, 6, 7), 1),
    **dict.fromkeys((3, 8), 2),
    **dict.fromkeys((4, 9, 11, 13), 4),
    **dict.fromkeys((5, 10, 12, 16, 17, 18), 8),
}

# Number of leading bytes read to detect the file format.
_PREFIX_SIZE_BYTES = 64 * 1024

_INI_HEADER_PATTERN = re.compile(rb"(?:\xef\xbb\xbf)?\s*\[[^\]\r\n]+\]\r?\n")

# An ``.svslide`` image is an SQLite database. These tables hold the slide and scan metadata.
_SQLITE_MAGIC = b"SQLite format 3\0"
_METADATA_TABLES = ("SVSlideDataXPO", "SVHRScanDataXPO")
SQLITE_SECTION_HEADER = "[SQLite]\n"

# Maps the four magic bytes to the struct codes for byte order, entry counts and offsets.
_TIFF_VARIANTS = {b"II*\0": "<HI", b"MM\0*": ">HI", b"II+\0": "<QQ", b"MM\0+": ">QQ"}


def read_image_header(file: BinaryIO, tags: Collection[int] | None = None) -> bytes:
    """Return the header bytes needed to decode an image's properties.

    Scanners often write a TIFF's image file directory (IFD) after gigabytes of tiles, so the first
    IFD and the values of ``tags`` (default: all) are repacked into a small TIFF of the same variant.
    An INI file contains only metadata and is read in full. For an SQLite file on a mounted share,
    the metadata fields are returned as INI text. Other files have no decodable properties, so their
    leading bytes are returned.
    """
    prefix = file.read(_PREFIX_SIZE_BYTES)
    if _INI_HEADER_PATTERN.match(prefix):
        return prefix + file.read()
    if prefix.startswith(_SQLITE_MAGIC) and isinstance(
        getattr(file, "name", None), str
    ):
        return _read_sqlite_metadata(file.name) or prefix
    if prefix[:4] not in _TIFF_VARIANTS:
        return prefix
    try:
        return _repack_tiff_directory(file, tags, *_TIFF_VARIANTS[prefix[:4]])
    except EOFError:
        return prefix


def _read_sqlite_metadata(path: str) -> bytes | None:
    """Return the metadata tables as INI text, or None on a database error.

    Only the pages of those tables are read, and the file is neither locked nor modified.
    """
    fields = []
    try:
        with closing(
            sqlite3.connect(f"{Path(path).as_uri()}?immutable=1", uri=True)
        ) as connection:
            existing_tables = {
                name for (name,) in connection.execute("SELECT name FROM sqlite_master")
            }
            for table in (name for name in _METADATA_TABLES if name in existing_tables):
                cursor = connection.execute(f"SELECT * FROM {table}")
                column_names = [column[0] for column in cursor.description]
                fields += [field for row in cursor for field in zip(column_names, row)]
    except sqlite3.DatabaseError:
        return None
    scalar_fields = (
        (name, value) for name, value in fields if isinstance(value, (str, int, float))
    )
    lines = (f"{name}={' '.join(str(value).split())}" for name, value in scalar_fields)
    return (SQLITE_SECTION_HEADER + "\n".join(lines)).encode()


def _repack_tiff_directory(
    file: BinaryIO,
    tags: Collection[int] | None,
    byte_order: str,
    count_format: str,
    offset_format: str,
) -> bytes:
    file_size = file.seek(0, io.SEEK_END)
    offset_size = struct.calcsize(offset_format)

    def read_at(offset: int, size: int) -> bytes:
        if offset + size > file_size:
            raise EOFError
        file.seek(offset)
        return file.read(size)

    def read_int_at(offset: int, format_code: str) -> int:
        return struct.unpack(
            byte_order + format_code, read_at(offset, struct.calcsize(format_code))
        )[0]

    entry_struct = struct.Struct(f"{byte_order}HH{offset_format}{offset_format}")
    ifd_offset = read_int_at(offset_size, offset_format)
    if ifd_offset < 2 * offset_size:
        raise EOFError
    table_size = read_int_at(ifd_offset, count_format) * entry_struct.size
    entry_table = read_at(
        ifd_offset + struct.calcsize(count_format), table_size + offset_size
    )[:table_size]
    selected_entries = [
        entry
        for entry in entry_struct.iter_unpack(entry_table)
        if tags is None or entry[0] in tags
    ]

    packed = read_at(0, offset_size) + struct.pack(
        byte_order + offset_format + count_format,
        2 * offset_size,
        len(selected_entries),
    )
    values_start = len(packed) + len(selected_entries) * entry_struct.size + offset_size
    values = bytearray()
    for tag, field_type, value_count, value_or_offset in selected_entries:
        size = value_count * TYPE_WIDTHS.get(field_type, 1)
        if size > offset_size:
            # A string may lack its NUL terminator. An out-of-bounds offset stays out of bounds.
            if value_or_offset + size - 1 <= file_size:
                offset, value_or_offset = value_or_offset, values_start + len(values)
                values += read_at(offset, min(size, file_size - offset)).ljust(
                    size, b"\0"
                )
            else:
                value_or_offset = 2 ** (8 * offset_size - 1) - 1
        packed += entry_struct.pack(tag, field_type, value_count, value_or_offset)
    return packed + bytes(offset_size) + values
