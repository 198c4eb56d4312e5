"""Tables extracted from multiple snapshots, each with its own header.

Column positions are resolved once per file, and records are then read by position.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    count_if,
    get,
    inline_outer,
    lit,
    struct,
    transform,
    when,
)

from trialweave.functions.base import built_once
from trialweave.functions.csv_text import cell_at
from trialweave.functions.dates import parse_date, parse_timestamp
from trialweave.functions.text import is_present, normalize_id, standard_name
from trialweave.operators.columns import add_provenance_columns
from trialweave.operators.reshape import union_tables
from trialweave.plans.assays.results import ID_COLUMNS
from trialweave.plans.landing.labels import explode_labels
from trialweave.plans.landing.renaming import resolve_chains
from trialweave.sources import landing as zone
from trialweave.sources.rules import renames

# Dataset name patterns: case-insensitive substrings for inventories and assay results, and a
# suffix for biopsy forms.
INVENTORY_DATASETS = ("_inv",)
RESULT_DATASETS = ("_res",)
BIOPSY_SUFFIX = "_BIOPSY"

# Standard tissue inventory columns, mapped to the header labels that vendors usually use.
INVENTORY_LABELS = {
    "specimen_id": "Specimen ID",
    "study_id": "Study ID",
    "screening_id": "Screening ID",
    "visit_code": "Visit Code",
    "received_date": "Received Date",
    "specimen_status": "Status",
}

# Standard biopsy columns, mapped to their header labels in the biopsy form.
BIOPSY_LABELS = {
    "study_id": "study_id",
    "enrollment_id": "subject_name",
    "visit_kit_type": "event_oid",
    "specimen_id": "bx_ref",
    "surgical_path_id": "bx_path_id",
    "tumor_type": "bx_tumor",
    "lesion_site": "bx_site",
    "harvest_location": "bx_location",
    "preparation_type": "bx_prep",
    "collection_method": "bx_method",
    "collect_datetime": "bx_date",
}


def union_inventories(landing: DataFrame) -> DataFrame:
    """Union the records of all inventory snapshots, reading ``INVENTORY_LABELS`` as strings.

    ``other_cells`` counts the non-empty values in unmapped columns.
    """
    files = zone.spread(
        zone.snapshots(landing.filter(zone.match_dataset_patterns(INVENTORY_DATASETS)))
    )
    with_positions = _add_label_positions(
        add_provenance_columns(files), INVENTORY_LABELS
    )
    with_positions = with_positions.withColumn("width", array_size("labels"))
    records = zone.records(
        with_positions, "file_path", "file_name", "file_date", "positions", "width"
    )
    mapped_count = sum(col(name).isNotNull().cast("int") for name in INVENTORY_LABELS)
    unmapped_count = (
        array_size(F.filter(F.slice("cells", 1, "width"), is_present)) - mapped_count
    )
    return records.withColumns(_cells_by_name(INVENTORY_LABELS)).select(
        "file_path",
        "record_number",
        "file_name",
        "file_date",
        *INVENTORY_LABELS,
        unmapped_count.alias("other_cells"),
    )


def harmonize_inventories(landing: DataFrame) -> DataFrame:
    """Map current inventory records to the standard schema using each dataset's rename rules."""
    landing = landing.filter(zone.match_dataset_patterns(INVENTORY_DATASETS))
    resolved_renames = resolve_chains(renames(landing)).withColumnRenamed(
        "old_name", "label"
    )
    resolved_name = coalesce("final_name", standard_name("label"))
    first_positions = [
        F.min(when(resolved_name == target_name, col("label_position"))).alias(
            target_name
        )
        for target_name in INVENTORY_LABELS
    ]
    positions = (
        explode_labels(zone.read_current_headers(landing), "dataset", "file_path")
        .join(resolved_renames, ["dataset", "label"], "left")
        .groupBy("file_path")
        .agg(struct(*first_positions).alias("positions"))
    )
    return (
        zone.records(
            zone.select_listed_snapshots(landing, positions), "dataset", "positions"
        )
        .withColumns(_cells_by_name(INVENTORY_LABELS))
        .select("dataset", "record_number", *INVENTORY_LABELS)
        .withColumns(
            {
                "specimen_id": normalize_id("specimen_id"),
                "screening_id": normalize_id("screening_id"),
                "received_date": parse_date("received_date"),
            }
        )
    )


def unpivot_result_files(landing: DataFrame) -> DataFrame:
    """Unpivot the current result files to one row per result.

    A record with no results is kept as a single row with null assay columns.
    """
    files = zone.get_current_snapshots(
        landing.filter(zone.match_dataset_patterns(RESULT_DATASETS))
    )
    first_assay_position = len(ID_COLUMNS) + 1
    assays = F.slice("labels", first_assay_position, array_size("labels"))
    results = transform(
        "assays",
        lambda assay, index: struct(
            (index + first_assay_position).alias("label_position"),
            assay.alias("assay"),
            get("cells", index + len(ID_COLUMNS)).alias("assay_result"),
        ),
    )
    non_empty_results = F.filter(
        results, lambda result: is_present(result["assay_result"])
    )
    return (
        zone.records(
            zone.with_labels(files).withColumn("assays", assays), "file_path", "assays"
        )
        .withColumns(
            {
                name: cell_at("cells", position)
                for position, name in enumerate(ID_COLUMNS, 1)
            }
        )
        .select("*", inline_outer(non_empty_results))
        .select(
            "file_path",
            "record_number",
            "label_position",
            *ID_COLUMNS,
            "assay",
            "assay_result",
        )
    )


def extract_biopsies(landing: DataFrame, studies: DataFrame) -> DataFrame:
    """Extract biopsies for the given studies from current forms that have all required labels."""
    valid_forms = _biopsy_forms(landing).filter(array_size(_missing_labels()) == 0)
    biopsies = (
        zone.records(valid_forms, "positions")
        .withColumns(_cells_by_name(BIOPSY_LABELS))
        .select(*BIOPSY_LABELS)
        .withColumns(
            {
                "specimen_id": normalize_id("specimen_id"),
                "collect_datetime": parse_timestamp("collect_datetime"),
                "specimen_type": lit("Tissue"),
            }
        )
    )
    return biopsies.join(studies.select("study_id"), "study_id", "left_semi")


def find_rejected_biopsy_forms(landing: DataFrame) -> DataFrame:
    """Return the current biopsy forms that cannot be extracted, with their ``missing_labels``."""
    headers = zone.read_current_headers(_biopsy_datasets(landing))
    checked_forms = headers.select(
        "dataset", "file_path", _missing_labels().alias("missing_labels")
    )
    return checked_forms.filter(array_size("missing_labels") > 0)


def track_biopsies(landing: DataFrame) -> DataFrame:
    """Reconcile specimen IDs between the current biopsy forms and the current inventories."""
    biopsy_ids = zone.records(_biopsy_forms(landing), "positions").select(
        normalize_id(cell_at("cells", col("positions.specimen_id"))).alias(
            "specimen_id"
        ),
        lit(True).alias("on_form"),
    )
    inventory_ids = harmonize_inventories(landing).select(
        "specimen_id", lit(False).alias("on_form")
    )
    outcome = (
        when(col("inventory_records") == 0, "not_received")
        .when(col("biopsy_records") == 0, "not_recorded")
        .otherwise("received")
    )
    return (
        union_tables(biopsy_ids, inventory_ids)
        .groupBy("specimen_id")
        .agg(
            count_if("on_form").alias("biopsy_records"),
            count_if(~col("on_form")).alias("inventory_records"),
        )
        .dropna(subset="specimen_id")
        .withColumn("outcome", outcome)
    )


def _biopsy_datasets(landing: DataFrame) -> DataFrame:
    return landing.filter(zone.dataset_name().endswith(BIOPSY_SUFFIX))


def _biopsy_forms(landing: DataFrame) -> DataFrame:
    return _add_label_positions(
        zone.get_current_snapshots(_biopsy_datasets(landing)), BIOPSY_LABELS
    )


@built_once
def _missing_labels() -> Column:
    return array_except(lit(list(BIOPSY_LABELS.values())), "labels")


def _add_label_positions(files: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    return zone.with_labels(files).withColumn(
        "positions", zone.get_label_positions(labels)
    )


def _cells_by_name(names: Iterable[str]) -> dict[str, Column]:
    return {name: _cell(name) for name in names}


@built_once
def _cell(name: str) -> Column:
    return cell_at("cells", col("positions")[name])
