"""Expressions derived from a slide scan's path and request ID."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, concat_ws, get, lit, split, when

from trialweave.functions.base import ColumnOrName, as_column, built_once
from trialweave.functions.paths import file_extension
from trialweave.functions.text import split_in_two

# Extensions of the accepted whole-slide image formats.
IMAGE_EXTENSIONS = (
    ".svs",
    ".tif",
    ".ndpi",
    ".vms",
    ".vmu",
    ".scn",
    ".mrxs",
    ".tiff",
    ".svslide",
    ".bif",
)


@built_once
def is_image(path: ColumnOrName) -> Column:
    """Check whether the path has an accepted image extension (case-sensitive)."""
    return file_extension(path).isin(*IMAGE_EXTENSIONS)


@built_once
def study_label(request_id: ColumnOrName) -> Column:
    """Build a label such as ``[21-0040]`` from request ``21-0040-(1)``; other formats give ``[]``."""
    study, suffix = split_in_two(request_id, "-(")
    return concat_ws("", lit("["), when(suffix.isNotNull(), study), lit("]"))


@built_once
def viewer_url(path: ColumnOrName, base: str) -> Column:
    """Build the slide viewer URL, which identifies a scan by its path from the third segment on."""
    path = as_column(path)
    segments = split(path, "/", 4)
    subpath = concat(get(segments, 2), lit("%2F"), get(segments, 3))
    return concat(lit(base), coalesce(subpath, concat(lit("%2F"), path)))
