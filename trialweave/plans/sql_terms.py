"""DuckDB SQL fragments shared by the ``sql`` module of each domain.

The reference SQL favours readability over scalability and is deliberately independent of the Spark
code it verifies.
"""

RUN_DATE = "DATE '2024-02-01'"
IMAGE_MOUNT = "/mnt/imaging/share/whole_slide/"
UPPER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ'"
LOWER = "'abcdefghijklmnopqrstuvwxyz'"


def null_if_missing_sql(expr: str) -> str:
    """Return SQL that converts empty strings and missing-value markers to null."""
    return f"(CASE WHEN {expr} NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN {expr} END)"


def clean_id(expr: str) -> str:
    """Return SQL that strips a trailing ``.0`` from an integer ID and nulls out missing values."""
    return rf"regexp_replace({null_if_missing_sql(expr)}, '^(-?[0-9]+)\.0+$', '\1')"


def timestamp(expr: str) -> str:
    """Return SQL that parses a string in any supported date format as a timestamp."""
    pattern = r"(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}|\d\d-[A-Za-z]{3}-\d{4})( \d\d:\d\d(:\d\d)?)?"
    date_formats = ("%Y-%m-%d", "%m/%d/%Y", "%d-%b-%Y")
    time_formats = ("", " %H:%M", " %H:%M:%S")
    formats = [
        date_fmt + time_fmt for date_fmt in date_formats for time_fmt in time_formats
    ]
    return f"try_strptime(regexp_extract({expr}, '^{pattern}$'), {formats})"


def parse_compact_date_sql(expr: str) -> str:
    """Return SQL that parses a ``YYYYMMDD`` string as a date."""
    return rf"try_strptime(regexp_extract({expr}, '^\d{{8}}$'), '%Y%m%d')::DATE"


def file_name(path: str) -> str:
    """Return SQL that extracts the file name after the last slash of a path."""
    return f"string_split({path}, '/')[-1]"


def extension(path: str) -> str:
    """Return SQL that extracts the file extension with its dot, ignoring leading dots."""
    return rf"regexp_extract({file_name(path)}, '[^.]\.*(\.[^.]*)$', 1)"


def file_date(path: str) -> str:
    """Return SQL that parses the date suffix of a file name."""
    return parse_compact_date_sql(
        f"string_split(string_split({file_name(path)}, '_')[-1], '.')[1]"
    )


def is_image(path: str) -> str:
    """Return SQL that checks whether a path has a whole-slide image extension."""
    extensions = "'.svs', '.tif', '.ndpi', '.vms', '.vmu', '.scn', '.mrxs', '.tiff', '.svslide', '.bif'"
    return f"({extension(path)} IN ({extensions}))"


def implied_status(visit_name: str) -> str:
    """Return SQL that maps a visit name to the subject status it implies."""
    return f"""(CASE
        WHEN {visit_name} IN ('Screen Failure', 'Screening', 'Re-Screened') THEN {visit_name}
        WHEN {visit_name} = 'Randomization Visit' THEN 'Randomized' ELSE 'OTHER' END)"""


_FILE_RANK_COLUMNS = """study_id, file_path, file_modified,
    dense_rank() OVER (PARTITION BY study_id ORDER BY file_modified, file_path) AS file_number,
    dense_rank() OVER (PARTITION BY study_id ORDER BY file_modified DESC, file_path DESC) AS age"""

# Defines all_containers (cleaned lab rows from all files) and containers (latest file per study).
CONTAINERS_CTE = f"""cleaned_lab AS (
    SELECT {_FILE_RANK_COLUMNS},
        {clean_id("patient_id")} AS patient_id,
        {clean_id("screening_number")} AS screening_number,
        {clean_id("accession_number")} AS accession_number,
        {clean_id("container_number")} AS container_number,
        {clean_id("container_barcode")} AS container_barcode,
        replace({null_if_missing_sql("visit_code")}, '*', '') AS visit_code,
        replace({null_if_missing_sql("visit_description")}, '*', '') AS visit_description,
        {timestamp("visit_time")} AS visit_time,
        {timestamp("collection_date")}::DATE AS collection_date,
        {null_if_missing_sql("collection_time")} AS collection_time,
        {timestamp("receipt_date")}::DATE AS receipt_date,
        {null_if_missing_sql("specimen_class")} AS specimen_class,
        {null_if_missing_sql("specimen_class_description")} AS specimen_class_description,
        {null_if_missing_sql("specimen_status")} AS specimen_status,
        {null_if_missing_sql("shipped_to")} AS shipped_to,
        {timestamp("shipped_time")} AS shipped_time,
        list_count([{null_if_missing_sql("visit_time")}, {null_if_missing_sql("collection_date")},
            {null_if_missing_sql("receipt_date")}, {null_if_missing_sql("shipped_time")}]) AS dates_given
    FROM lab_containers
), all_containers AS (
    SELECT *, {file_name("file_path")} AS file_name, {file_date("file_path")} AS file_date,
        if(length(container_number) = 1, '0', '') || container_number AS container_number_padded,
        accession_number || container_number_padded AS specimen_id
    FROM cleaned_lab
), containers AS (SELECT * FROM all_containers WHERE age = 1)"""

# Defines samples (cleaned rows of each study's latest sample list) and roots (those with no parent).
SAMPLES_CTE = f"""samples AS (
    SELECT {_FILE_RANK_COLUMNS},
        {null_if_missing_sql("visit_name")} AS visit_name,
        {clean_id("enrollment_number")} AS enrollment_number,
        {clean_id("screening_number")} AS screening_number,
        {null_if_missing_sql("sample_id")} AS sample_id,
        {null_if_missing_sql("barcode")} AS barcode,
        {null_if_missing_sql("parent_barcode")} AS parent_barcode,
        {null_if_missing_sql("sample_type")} AS sample_type,
        {null_if_missing_sql("sample_status")} AS sample_status,
        {null_if_missing_sql("received_by")} AS received_by,
        {timestamp("received_date")}::DATE AS received_date,
        {null_if_missing_sql("storage_location")} AS storage_location,
        {file_name("file_path")} AS file_name, {file_date("file_path")} AS file_date
    FROM repo_samples QUALIFY age = 1
), roots AS (SELECT * FROM samples WHERE parent_barcode IS NULL)"""

# Defines enrolled (subject records joined to their study).
ENROLLED_CTE = "enrolled AS (SELECT * FROM subjects JOIN studies USING (study_rec_id))"

# Defines recorded (status attributes of export lines, for each study ID in the file name).
RECORDED_STATUSES_CTE = f"""recorded AS (
    SELECT study_id, screening_number, source_file_name, attribute_value AS status,
        {parse_compact_date_sql("substr(source_file_name, 25, 8)")} AS export_date
    FROM source_subjects
    JOIN source_attributes USING (source_file_rec_id, origin_rec_id)
    JOIN (SELECT DISTINCT study_id FROM studies) ON contains(source_file_name, study_id)
    WHERE attribute_name = 'SUBJECT_STATUS' AND screening_number IS NOT NULL
)"""
