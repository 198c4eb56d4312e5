"""Extract scanner metadata from image headers, with one row per property."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode_outer,
    inline_outer,
    lit,
    ltrim,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    trim,
    when,
    zip_with,
)

from trialweave.functions.base import map_lookup
from trialweave.functions.paths import file_extension
from trialweave.functions.text import normalize_id
from trialweave.operators.joins import join_lookup
from trialweave.sources.image_heads import SQLITE_SECTION_HEADER
from trialweave.sources.slide_images import (
    BIG_TIFF,
    CLASSIC_TIFF,
    OBJECTIVE_POWER_KEY,
    get_entry_type,
    find_sidecar_files,
    get_entry_tag,
    with_header_bytes,
    with_magnification,
)
from trialweave.workspace import materialize

# Names of known TIFF tags. Other tags are reported by number.
TAG_NAMES = {
    256: "ImageWidth",
    257: "ImageLength",
    259: "Compression",
    270: "ImageDescription",
    271: "Make",
    272: "Model",
    305: "Software",
    306: "DateTime",
    322: "TileWidth",
    323: "TileLength",
    700: "XMP",
    65421: "SourceLens",
}

# Maps format-specific property names to standard names.
STANDARD_NAMES = {
    OBJECTIVE_POWER_KEY: "objective_power",
    "tiff.SourceLens": "objective_power",
    "SourceLens": "objective_power",
    "objective": "objective_power",
    "Magnification": "objective_power",
    "OBJECTIVE_MAGNIFICATION": "objective_power",
    "NominalLensMagnification": "objective_power",
    "MPP": "microns_per_pixel",
    "ScanRes": "microns_per_pixel",
    "tiff.ImageWidth": "width",
    "tiff.ImageLength": "height",
}

_INI_START_PATTERN = r"\A\x{FEFF}?\s*\[[^\]\r\n]+\]\r?\n"

# Each pattern captures a name and a value.
_PLAIN_FIELD_PATTERN = r"(?:\A|[|\r\n]) *+([^|\r\n=]++)=([^|\r\n]*+)"
_XML_FIELD_PATTERN = r"""[<\s]([\w:.-]++)(?:=["']|>(?=[^<]*+</))([^<"']*+)"""


def extract_scanner_properties(
    images: DataFrame, catalog: DataFrame | None = None
) -> DataFrame:
    """Return one row per image and ``property``, with its ``value`` and any ``standard_name``.

    The ``layout`` is detected from the content, not the extension. Classic TIFF and BigTIFF files
    yield the tags of their first directory (IFD) and any ``key = value`` or XML fields in the tag
    values. INI files yield their keys, and SQLite files their scan metadata. Any other header
    yields one row with the layout ``unknown``.

    If an image has a sidecar file in the share's ``catalog``, the sidecar's properties are also
    included, identified by ``source_path``. Lists are space-separated, and values stored beyond
    the header bytes are null.
    """
    headers = with_header_bytes(images).select("file_path", "file_path", "head_bytes")
    if catalog is not None:
        sidecars = with_header_bytes(find_sidecar_files(images, catalog))
        headers = headers.union(
            sidecars.select("image_path", "file_path", "head_bytes")
        )

    text = make_valid_utf8(col("head_bytes").cast("string"))
    classic_ifd, big_ifd, entry, entry_type, tag = map(
        col, ("classic", "big", "entry", "kind", "tag")
    )
    layout = (
        when(classic_ifd.isNotNull(), "tiff")
        .when(big_ifd.isNotNull(), "bigtiff")
        .when(text.startswith(SQLITE_SECTION_HEADER), "sqlite")
        .when(text.rlike(_INI_START_PATTERN), "ini")
        .otherwise("unknown")
    )
    content = (
        when(col("layout") == "tiff", CLASSIC_TIFF.value(entry, entry_type))
        .when(col("layout") == "bigtiff", BIG_TIFF.value(entry, entry_type))
        .when(col("layout").isin("ini", "sqlite"), text)
    )
    tag_name = concat(
        lit("tiff."), coalesce(map_lookup(tag, TAG_NAMES), tag.cast("string"))
    )
    tag_property = when(
        tag.isNotNull(), array(_property_struct(tag_name, col("content")))
    )
    properties = concat(tag_property.otherwise(array()), _parse_fields(col("content")))
    return (
        headers.toDF("file_path", "source_path", "head_bytes")
        .withColumns({"classic": CLASSIC_TIFF.directory(), "big": BIG_TIFF.directory()})
        .withColumns(
            {
                "classic": CLASSIC_TIFF.entries(classic_ifd),
                "big": BIG_TIFF.entries(big_ifd),
            }
        )
        .withColumns({"layout": layout, "extension": file_extension("file_path")})
        .withColumn("entry", explode_outer(coalesce(classic_ifd, big_ifd)))
        .withColumns({"tag": get_entry_tag(entry), "kind": get_entry_type(entry)})
        .withColumn("content", content)
        .select(
            "file_path", "extension", "source_path", "layout", inline_outer(properties)
        )
        .withColumn("standard_name", map_lookup("property", STANDARD_NAMES))
    )


def with_any_magnification(
    images: DataFrame, catalog: DataFrame | None = None
) -> DataFrame:
    """Apply ``with_magnification``, falling back to the objective power from any format."""
    headers = materialize(with_header_bytes(images))
    objective_powers = (
        extract_scanner_properties(headers, catalog)
        .filter(col("standard_name") == "objective_power")
        .groupBy("file_path")
        .agg(F.max(normalize_id("value")).alias("power"))
    )
    fallback = when(col("outcome") != "found", concat("power", lit("x")))
    updated_columns = {
        "max_magnification": coalesce(fallback, "max_magnification"),
        "outcome": when(fallback.isNotNull(), "found").otherwise(col("outcome")),
    }
    joined = join_lookup(with_magnification(headers), objective_powers, ["file_path"])
    return joined.withColumns(updated_columns).drop("power")


def _property_struct(name: Column, value: Column) -> Column:
    return struct(name.alias("property"), value.alias("value"))


def _parse_fields(text: Column) -> Column:
    def extract_pairs(pattern: str) -> Column:
        names, values = (
            regexp_extract_all(text, lit(pattern), group) for group in (1, 2)
        )
        return zip_with(
            names, values, lambda name, value: _property_struct(trim(name), trim(value))
        )

    return (
        when(ltrim(text).startswith("<"), extract_pairs(_XML_FIELD_PATTERN))
        .when(text.contains("="), extract_pairs(_PLAIN_FIELD_PATTERN))
        .otherwise(array())
    )
