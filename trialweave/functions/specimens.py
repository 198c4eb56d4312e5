"""Expressions for specimen IDs and the central lab's class codes."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, substring

from trialweave.functions.base import ColumnOrName, as_column, built_once, map_lookup
from trialweave.functions.text import zero_pad

# Maps each lab class code to its specimen type and dosing timepoint ('' if not tied to a dose).
CLASS_CODES = {
    "SM01": ("Serum", ""),
    "SM02": ("Serum", "PREDOSE"),
    "SM03": ("Serum", "EOI"),
    "SM04": ("Serum", "2HR"),
    "SM05": ("Serum", "24HR"),
    "SM06": ("Serum", ""),
    "SM07": ("Serum", "PREDOSE"),
    "SM09": ("Serum", "PREDOSE"),
    "SM10": ("Plasma", ""),
    "SM11": ("Plasma", "PREDOSE"),
    "SM12": ("Plasma", "EOI"),
    "SM13": ("Plasma", "24HR"),
    "SM14": ("Serum", ""),
    "SM15": ("Serum", "PREDOSE"),
}


@built_once
def specimen_id(
    accession_number: ColumnOrName, container_number: ColumnOrName
) -> Column:
    """Concatenate the kit accession number and padded container number; null if either is null."""
    return concat(as_column(accession_number), zero_pad(container_number))


def class_code(specimen_class: ColumnOrName) -> Column:
    """Extract the four-character code prefix from a specimen class such as ``SM02/SERUM``."""
    return substring(as_column(specimen_class), 1, 4)


def decode_specimen_type(code: ColumnOrName) -> Column:
    """Map a class code to ``Serum`` or ``Plasma``, or to null if the code is unknown."""
    return map_lookup(
        code, {key: specimen_type for key, (specimen_type, _) in CLASS_CODES.items()}
    )


def decode_timepoint(code: ColumnOrName) -> Column:
    """Map a class code to its dosing timepoint: ``''`` if it has none, null if it is unknown."""
    return map_lookup(
        code, {key: timepoint for key, (_, timepoint) in CLASS_CODES.items()}
    )
