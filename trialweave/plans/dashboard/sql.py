"""DuckDB SQL reference implementations of the dashboard jobs, used as expected results in tests."""

from trialweave.plans.lab.sql import LAB_CONTAINER_LOAD
from trialweave.plans.landing.sql import (
    ASSAY_FILES_UNPIVOT,
    BIOPSY_EXTRACT,
    HARMONIZED_INVENTORY,
)
from trialweave.plans.specimens.sql import SPECIMEN_LINEAGE
from trialweave.plans.sql_terms import ENROLLED_CTE, null_if_missing_sql
from trialweave.plans.subjects.sql import SUBJECT_STATUS, SUBJECT_VISITS

_STRIP_FLOAT_SUFFIX_ARGS = r"'^(-?[0-9]+)\.0+$', '\1'"

TRIAL_DASHBOARD = rf"""
WITH statuses AS (SELECT COLUMNS(*) AS 'clin_\0' FROM ({SUBJECT_STATUS})),
clin AS (SELECT *, regexp_replace(clin_screening_number, {_STRIP_FLOAT_SUFFIX_ARGS}) AS subject FROM statuses),
lab AS (SELECT COLUMNS(*) AS 'lab_\0' FROM ({LAB_CONTAINER_LOAD})),
repo AS (SELECT COLUMNS(*) AS 'repo_\0' FROM ({SPECIMEN_LINEAGE})),
activity AS (
    SELECT study_id, screening_number, visit_name AS clin_visit_name, visit_date AS clin_visit_date
    FROM ({SUBJECT_VISITS})
    UNION ALL BY NAME
    SELECT coalesce(lab_study_id, repo_study_id) AS study_id,
        coalesce(lab_screening_number, repo_l1_screening_number) AS screening_number,
        * EXCLUDE (lab_study_id, repo_study_id)
    FROM lab FULL JOIN repo ON lab_study_id = repo_study_id AND lab_specimen_id = repo_l1_barcode
)
SELECT coalesce(study_id, clin_study_id) AS study_id,
    * EXCLUDE (study_id, screening_number, subject)
FROM clin FULL JOIN activity ON clin_study_id = study_id
    AND subject = regexp_replace(screening_number, {_STRIP_FLOAT_SUFFIX_ARGS})
"""

TISSUE_DASHBOARD = f"""
WITH {ENROLLED_CTE}, events AS (
    SELECT study_id, visit_kit_type AS visit_code, collect_datetime, 'form' AS origin, (
        SELECT first(screening_number ORDER BY patient_rec_id DESC) FROM enrolled e
        WHERE e.study_id = b.study_id AND patient_number = regexp_replace(enrollment_id, {_STRIP_FLOAT_SUFFIX_ARGS})
    ) AS screening_number
    FROM ({BIOPSY_EXTRACT}) b
    UNION ALL BY NAME
    SELECT study_id, visit_code, received_date, 'stock' AS origin, screening_id AS screening_number
    FROM ({HARMONIZED_INVENTORY})
    UNION ALL BY NAME
    SELECT study_id, visit_code, assay_result, file_path || '#' || record_number AS result_record,
        regexp_replace(screening_id, {_STRIP_FLOAT_SUFFIX_ARGS}) AS screening_number
    FROM ({ASSAY_FILES_UNPIVOT})
), last_records AS (
    FROM enrolled
    QUALIFY patient_rec_id = max(patient_rec_id) OVER (PARTITION BY study_id, screening_number)
)
SELECT study_id, screening_number, visit_code, arm_name, site_number,
    count(*) FILTER (origin = 'form') AS biopsies,
    count(*) FILTER (origin = 'stock') AS inventory_records,
    count(DISTINCT result_record) AS result_records, count(assay_result) AS results,
    min(collect_datetime) AS first_collected, min(received_date) AS first_received,
    CASE WHEN results > 0 THEN 'tested' WHEN inventory_records + result_records > 0 THEN 'received'
        ELSE 'collected' END AS stage
FROM events LEFT JOIN last_records USING (study_id, screening_number)
WHERE study_id IN (SELECT study_id FROM studies)
GROUP BY study_id, screening_number, visit_code, arm_name, site_number
"""

_SUBJECT_TEXT_COLUMNS = (
    """screening_number patient_number arm_name cohort_name indication gender
    site_number site_name site_country principal_investigator""".split()
)

CSV_EXPORT_ROUND_TRIP = f"""
SELECT * REPLACE ({", ".join(f"{null_if_missing_sql(name)} AS {name}" for name in _SUBJECT_TEXT_COLUMNS)})
FROM subjects
"""
