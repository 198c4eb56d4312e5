"""Schemas and readers for the raw input tables, stored at ``<folder>/<name>.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col


def _schema(column_specs: str) -> str:
    """Build a DDL schema from ``name`` or ``name:type`` tokens. The type defaults to string."""
    fields = (spec.partition(":") for spec in column_specs.split())
    return ", ".join(f"{name} {data_type or 'string'}" for name, _, data_type in fields)


SCHEMAS = {
    "studies": _schema(
        "study_rec_id:bigint study_id therapeutic_area full_title molecule_name"
    ),
    "subjects": _schema(
        """patient_rec_id:bigint study_rec_id:bigint screening_number patient_number arm_name
        cohort_name indication gender dob:date site_number site_name site_country
        principal_investigator"""
    ),
    "visits": _schema(
        "visit_id:bigint patient_rec_id:bigint visit_name visit_date:date"
    ),
    "source_subjects": _schema(
        """source_file_rec_id:bigint origin_rec_id:bigint source_file_name screening_number
        patient_number site_number site_name"""
    ),
    "source_attributes": _schema(
        "source_file_rec_id:bigint origin_rec_id:bigint attribute_name attribute_value"
    ),
    "lab_containers": _schema(
        """study_id file_path file_modified:timestamp_ntz patient_id screening_number
        accession_number container_number container_barcode visit_code visit_description
        visit_time collection_date collection_time receipt_date specimen_class
        specimen_class_description specimen_status shipped_to shipped_time"""
    ),
    "repo_samples": _schema(
        """study_id file_path file_modified:timestamp_ntz visit_name enrollment_number
        screening_number sample_id barcode parent_barcode sample_type sample_status received_by
        received_date storage_location"""
    ),
    "assay_results": _schema(
        """vendor_id study_id sample_id patient_id screening_id protocol_site visit_code
        cd3:double cd4:double cd8:double cd20:double cd68:double foxp3:double ki67:double
        granzyme_b:double tumor_pct:double necrosis_pct:double h_score:double rna_yield:double
        pdl1 her2 il6 msi"""
    ),
    "slides": _schema(
        """slide_id:bigint file_path barcode extra_tissue_comment extra_tissue_abbrev
        extra_tissue_name slide_type experiment slide_number antibody antibody_row antibody_clone
        dilution pcr_product cdna_id cdna_name dna_id stain block_id request_id tma_title
        is_control_group dose_group animal species strain treatment dosage dose_route cell_line
        tissue_type_abbrev tissue_type_name patient_number patient_source patient_diagnosis
        tissue_diagnosis verification_status pct_tumor origin_tissue_abbrev origin_tissue_name
        request_ref request_title project_code pathologist primary_investigator requestor
        lims_sync scan_date:timestamp_ntz"""
    ),
    "slide_files": _schema(
        "file_path size_bytes:bigint modified_at:timestamp_ntz head_bytes:binary"
    ),
    "slide_inventory": _schema(
        """sheet_row:bigint file_path barcode slide_type block_id request_id dose_group animal
        species treatment dosage tissue_type_name pathologist scan_date study_label
        file_extension viewer_url size_bytes max_magnification"""
    ),
    "landing_files": _schema("file_path modified_at:timestamp_ntz file_text"),
}


def read_table(
    spark: SparkSession, folder: str, name: str, study_ids: Sequence[str] | None = None
) -> DataFrame:
    """Read a raw table with its declared schema, optionally filtered to ``study_ids``."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
    return df if study_ids is None else df.filter(col("study_id").isin(list(study_ids)))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several raw tables and return them in the order of ``names``."""
    return [read_table(spark, folder, name) for name in names]
