"""Jobs that build and export dashboard extracts.

``tables`` is the directory of input tables. Jobs that write data do so under ``output``, which
defaults to a new directory in the cluster's shared storage.
"""

from collections.abc import Mapping, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trialweave.operators.sizing import repartition_for_parsing
from trialweave.plans.dashboard import extract, tissue
from trialweave.plans.lab.containers import build_container_listing
from trialweave.plans.landing import extracts as landing_extracts
from trialweave.plans.specimens.lineage import flatten_lineage
from trialweave.plans.subjects import jobs as subject_jobs
from trialweave.plans.subjects.roster import get_enrolled_subjects, join_roster_visits
from trialweave.session import WIDE_ROW_SETTINGS, session_settings
from trialweave.settings import RUN_DATE
from trialweave.sinks.exports import StudyExtractStore, export_csv
from trialweave.sinks.reports import report
from trialweave.sources import vendor_files
from trialweave.sources.delimited import read_csv
from trialweave.sources.landing import read_landing_zone
from trialweave.sources.tables import read_table, read_tables
from trialweave.sources.vendor_files import LAB_LAYOUT, SAMPLE_LAYOUT
from trialweave.workspace import (
    compact_steps,
    materialize,
    new_scratch_path,
    temporary_steps,
)

# Keep input splits small: rows are about 20x larger in memory than on disk, and a shuffle to many
# tasks buffers a whole split.
_DASHBOARD_SETTINGS = {**WIDE_ROW_SETTINGS, "spark.sql.files.maxPartitionBytes": "16m"}


def trial_dashboard(
    spark: SparkSession,
    tables: str,
    *,
    study_ids: Sequence[str] | None = None,
    lab_folders: Mapping[str, str] | None = None,
    sample_folders: Mapping[str, str] | None = None,
    labels: Mapping[str, str] | None = None,
    run_date: date = RUN_DATE,
    file_format: str = "csv",
    csv_compression: str = "gzip",
    output: str | None = None,
) -> DataFrame:
    """Publish each study's subjects, visits, containers and lineage as one wide, sorted extract.

    The result is read back from ``output``. ``lab_folders`` and ``sample_folders`` map study ids to
    dataset folders. If given, their latest CSV files are read instead of the corresponding table.
    ``labels`` maps the vendors' header labels to column names. ``csv_compression="none"`` publishes
    uncompressed CSV files.
    """

    def read_current_rows(
        table: str, layout: vendor_files.VendorLayout, folders: Mapping | None
    ):
        if folders is None:
            return vendor_files.get_current_rows(
                read_table(spark, tables, table, study_ids)
            )
        selected_folders = {
            study: folders[study]
            for study in folders
            if study in (study_ids or folders)
        }
        return materialize(
            vendor_files.read_latest_files(spark, selected_folders, layout, labels)
        )

    lab_rows = read_current_rows("lab_containers", LAB_LAYOUT, lab_folders)
    sample_rows = read_current_rows("repo_samples", SAMPLE_LAYOUT, sample_folders)
    output = output or new_scratch_path(spark, "dashboard")
    store = StudyExtractStore(spark, output, file_format, csv_compression)
    return _publish_dashboard(tables, lab_rows, sample_rows, study_ids, run_date, store)


def dashboard_folder_run(
    spark: SparkSession,
    tables: str,
    *,
    root: str,
    folders: Mapping[str, Sequence[str]],
    labels: Mapping[str, str] | None = None,
    run_date: date = RUN_DATE,
    csv_compression: str = "gzip",
    output: str | None = None,
) -> DataFrame:
    """Publish the dashboard from dataset folders and return a run summary for each known study.

    ``folders`` maps each study id to its lab folder and sample folder, relative to ``root``. A
    study missing either file is skipped and keeps its previous extract. Counts are computed from
    the published files, which are uncompressed CSV with ``csv_compression="none"``.
    """
    known_studies = read_table(spark, tables, "studies").select("study_id").distinct()
    requested_ids = [
        study
        for (study,) in known_studies.filter(
            col("study_id").isin(list(folders))
        ).collect()
    ]
    paths = {
        study: [f"{root.rstrip('/')}/{name}" for name in folders[study]]
        for study in requested_ids
    }
    latest_files = vendor_files.find_latest_files(
        spark, (p for pair in paths.values() for p in pair)
    )
    lab_files, sample_files = (
        {s: latest_files.get(pair[i]) for s, pair in paths.items()} for i in (0, 1)
    )

    def read_ready_files(
        files: Mapping, layout: vendor_files.VendorLayout
    ) -> DataFrame:
        selected_files = {study: files[study] for study in ready_ids}
        with compact_steps():
            return materialize(
                vendor_files.read_files(spark, selected_files, layout, labels)
            )

    if ready_ids := [
        study for study in requested_ids if lab_files[study] and sample_files[study]
    ]:
        output = output or new_scratch_path(spark, "dashboard")
        store = StudyExtractStore(spark, output, "csv", csv_compression)
        input_dfs = read_ready_files(lab_files, LAB_LAYOUT), read_ready_files(
            sample_files, SAMPLE_LAYOUT
        )
        published = _publish_dashboard(tables, *input_dfs, ready_ids, run_date, store)
    else:
        published = spark.createDataFrame([], extract.COUNTED_COLUMNS_SCHEMA)

    def to_path_array(files: Mapping) -> pa.Array:
        return pa.array(
            [file and file.file_path for file in files.values()], pa.string()
        )

    study_id_array = pa.array(requested_ids, pa.string())
    file_table = pa.table(
        {
            "study_id": study_id_array,
            "lab_file": to_path_array(lab_files),
            "sample_file": to_path_array(sample_files),
        }
    )
    deliveries = known_studies.join(
        spark.createDataFrame(file_table), "study_id", "left"
    )
    return extract.summarize_run(deliveries, published)


def tissue_dashboard(
    spark: SparkSession,
    tables: str,
    *,
    root: str | None = None,
    study_ids: Sequence[str] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Track each visit's tissue from the biopsy form through inventories to results, per study.

    The tracker is published to ``<output>/tracker`` and read back. Biopsy forms with missing labels
    are listed in ``<output>/rejected``.
    """
    output = output or new_scratch_path(spark, "tissue-dashboard")
    landing = read_landing_zone(spark, tables, root)
    studies = read_table(spark, tables, "studies", study_ids)
    rejected_forms = landing_extracts.find_rejected_biopsy_forms(landing)
    report(rejected_forms, "rejected biopsy forms", f"{output}/rejected")
    tracker = tissue.track_tissue(
        landing_extracts.extract_biopsies(landing, studies),
        landing_extracts.harmonize_inventories(landing),
        landing_extracts.unpivot_result_files(landing),
        get_enrolled_subjects(studies, read_table(spark, tables, "subjects")),
    ).join(studies, "study_id", "left_semi")
    store = StudyExtractStore(spark, f"{output}/tracker")
    return store.publish_sorted(tracker, tissue.VISIT_KEYS, study_ids)


def csv_export_round_trip(
    spark: SparkSession,
    tables: str,
    *,
    table: str = "subjects",
    output: str | None = None,
) -> DataFrame:
    """Export a table as CSV and read it back as a downstream consumer would."""
    df = read_table(spark, tables, table)
    location = output or new_scratch_path(spark, "csv-export")
    export_csv(df, location)
    return read_csv(spark, location, df.schema)


def _publish_dashboard(
    tables: str,
    lab_rows: DataFrame,
    sample_rows: DataFrame,
    study_ids: Sequence[str] | None,
    run_date: date,
    store: StudyExtractStore,
) -> DataFrame:
    spark = lab_rows.sparkSession
    n_files = len(lab_rows.inputFiles())
    lab_rows = repartition_for_parsing(lab_rows, "accession_number", n_files)
    studies = read_table(spark, tables, "studies", study_ids)
    with temporary_steps(spark), compact_steps(), session_settings(
        spark, _DASHBOARD_SETTINGS
    ):
        rows, subjects, n_rows = extract.join_listings(
            subject_jobs.subject_status(
                spark, tables, study_ids=study_ids, run_date=run_date
            ),
            join_roster_visits(
                studies, *read_tables(spark, tables, "subjects", "visits")
            ),
            build_container_listing(vendor_files.clean_containers(lab_rows)),
            flatten_lineage(SAMPLE_LAYOUT.clean(sample_rows)),
        )
        return store.publish_sorted(
            rows,
            extract.DISPLAY_ORDER,
            study_ids,
            details=subjects,
            is_stored=True,
            n_rows=n_rows,
        )
