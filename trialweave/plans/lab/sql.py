"""DuckDB SQL reference implementations of the lab jobs, used by tests to verify results."""

from trialweave.plans.sql_terms import CONTAINERS_CTE, ENROLLED_CTE, RUN_DATE

LAB_CONTAINER_LOAD = f"""
WITH {CONTAINERS_CTE}
SELECT * EXCLUDE (file_path, file_modified, file_number, age, dates_given) FROM containers
"""

_DECODED_CTES = f"""{CONTAINERS_CTE}, decoded AS (
    SELECT *, left(specimen_class, 4) AS class_code,
        CASE WHEN class_code SIMILAR TO 'SM1[0-3]' THEN 'Plasma'
            WHEN class_code SIMILAR TO 'SM(0[1-79]|1[45])' THEN 'Serum' END AS specimen_type,
        CASE WHEN class_code IN ('SM02', 'SM07', 'SM09', 'SM11', 'SM15') THEN 'PREDOSE'
            WHEN class_code IN ('SM03', 'SM12') THEN 'EOI'
            WHEN class_code = 'SM04' THEN '2HR'
            WHEN class_code IN ('SM05', 'SM13') THEN '24HR'
            WHEN class_code IN ('SM01', 'SM06', 'SM10', 'SM14') THEN '' END AS timepoint
    FROM containers
)"""

SPECIMEN_CLASS_DECODE = f"""
WITH {_DECODED_CTES} SELECT study_id, specimen_id, class_code, specimen_type, timepoint FROM decoded
"""

TIMEPOINT_COMPLETENESS = f"""
WITH {_DECODED_CTES}, timed AS (
    SELECT *, receipt_date IS NOT NULL AND specimen_status IS DISTINCT FROM 'Rejected' AS usable
    FROM decoded WHERE timepoint <> '' AND screening_number IS NOT NULL
        AND visit_code IS NOT NULL AND specimen_id IS NOT NULL
)
SELECT study_id, screening_number, visit_code, specimen_type,
    count(DISTINCT specimen_id) FILTER (usable AND timepoint = 'PREDOSE') AS predose,
    count(DISTINCT specimen_id) FILTER (usable AND timepoint = 'EOI') AS end_of_infusion,
    count(DISTINCT specimen_id) FILTER (usable AND timepoint = '2HR') AS hour_2,
    count(DISTINCT specimen_id) FILTER (usable AND timepoint = '24HR') AS hour_24,
    least(predose, end_of_infusion, hour_24) > 0 AND (hour_2 > 0 OR specimen_type = 'Plasma')
        AS is_complete
FROM timed GROUP BY study_id, screening_number, visit_code, specimen_type
"""

LAB_WEEKLY_BACKLOG = f"""
WITH {CONTAINERS_CTE}, specimens AS (
    SELECT study_id, date_trunc('week', min(receipt_date))::DATE AS week_in,
        date_trunc('week', if(
            min(shipped_time) < min(receipt_date), min(receipt_date), min(shipped_time)
        ))::DATE AS week_out
    FROM containers WHERE specimen_id IS NOT NULL
    GROUP BY study_id, specimen_id HAVING week_in IS NOT NULL
), weeks AS (
    SELECT study_id, unnest(generate_series(
        min(week_in), max(coalesce(week_out, week_in)), INTERVAL 7 DAY))::DATE AS week_start
    FROM specimens GROUP BY study_id
)
SELECT study_id, week_start, count(*) FILTER (week_in = week_start) AS received,
    count(*) FILTER (week_out = week_start) AS shipped,
    count(*) FILTER (week_in <= week_start) - count(*) FILTER (week_out <= week_start)
        AS not_shipped
FROM weeks JOIN specimens USING (study_id) GROUP BY ALL
"""

# The exact counts that approx_specimen_counts estimates.
EXACT_SPECIMEN_COUNTS = f"""
WITH {CONTAINERS_CTE}
SELECT study_id, count(*) AS row_count,
    count(DISTINCT study_id || '/' || screening_number) AS subjects,
    count(DISTINCT study_id || '/' || accession_number) AS kits,
    count(DISTINCT study_id || '/' || specimen_id) AS specimens
FROM all_containers GROUP BY ROLLUP (study_id)
"""

LAB_SNAPSHOT_CHANGES = f"""
WITH {CONTAINERS_CTE}, states AS (
    SELECT study_id, specimen_id, age, max(specimen_status) AS status,
        max(receipt_date) AS receipt_date, max(shipped_to) AS shipped_to
    FROM all_containers WHERE specimen_id IS NOT NULL GROUP BY ALL
)
SELECT study_id, specimen_id,
    CASE WHEN o.age IS NULL THEN 'added' WHEN n.age IS NULL THEN 'removed'
        WHEN o.status IS DISTINCT FROM n.status OR o.receipt_date IS DISTINCT FROM n.receipt_date
            OR o.shipped_to IS DISTINCT FROM n.shipped_to THEN 'changed'
    END AS change_kind,
    o.status AS old_status, n.status AS new_status,
    o.receipt_date AS old_receipt_date, n.receipt_date AS new_receipt_date,
    o.shipped_to AS old_shipped_to, n.shipped_to AS new_shipped_to
FROM (FROM states WHERE age = 2) o
FULL JOIN (FROM states WHERE age = 1) n USING (study_id, specimen_id)
WHERE change_kind IS NOT NULL
"""

LAB_CONTAINER_UPSERT = f"""
WITH {CONTAINERS_CTE}
SELECT study_id, specimen_id, specimen_status, receipt_date,
    arg_min(file_path, file_number) OVER specimen AS first_file, file_path AS last_file,
    count(DISTINCT file_number) OVER specimen AS files_seen, age > 1 AS withdrawn
FROM all_containers WHERE specimen_id IS NOT NULL
WINDOW specimen AS (PARTITION BY study_id, specimen_id)
QUALIFY row_number() OVER (
    specimen ORDER BY age, specimen_status DESC NULLS LAST, receipt_date DESC NULLS LAST) = 1
"""

LAB_QUALITY_REPORT = f"""
WITH {CONTAINERS_CTE}, {ENROLLED_CTE}, checked AS (
    SELECT study_id, specimen_id IS NULL AS no_id,
        count(specimen_id) OVER (PARTITION BY study_id, specimen_id) > 1 AS shared,
        screening_number IS NULL AS no_number,
        screening_number IS NOT NULL AND NOT EXISTS (
            FROM enrolled e
            WHERE e.study_id = c.study_id AND e.screening_number = c.screening_number) AS stranger,
        list_count([visit_time, collection_date, receipt_date, shipped_time]) < dates_given
            AS unreadable,
        coalesce(receipt_date < collection_date, false) AS too_early
    FROM containers c
)
SELECT study_id, count(*) AS total_rows, count(*) FILTER (no_id) AS no_specimen_id,
    count(*) FILTER (shared) AS shared_specimen_id,
    count(*) FILTER (no_number) AS no_screening_number,
    count(*) FILTER (stranger) AS unknown_subject,
    count(*) FILTER (unreadable) AS unreadable_date,
    count(*) FILTER (too_early) AS received_before_collected,
    count(*) FILTER (NOT (no_id OR shared OR no_number OR stranger OR unreadable OR too_early))
        AS passing_rows
FROM checked GROUP BY study_id
"""

FRESHNESS_GATED_PUBLISH = f"""
WITH {CONTAINERS_CTE}, gate AS (
    SELECT study_id, max(file_modified)::DATE = {RUN_DATE} AS refreshed
    FROM lab_containers GROUP BY study_id
)
SELECT study_id, specimen_status, count(*) AS containers, file_path, refreshed
FROM all_containers JOIN gate USING (study_id)
WHERE if(refreshed, age, file_number) = 1 GROUP BY ALL
"""

STUDY_EXTRACT_REFRESH = f"""
WITH {CONTAINERS_CTE}
SELECT lower(study_id) AS extract_study, file_name, specimen_id, screening_number, specimen_status
FROM all_containers WHERE if(study_id = 'ZT30100', age, file_number) = 1
"""

# The rows that specimen_rejection_model scores.
CONTAINERS_TO_SCORE = f"""
WITH {CONTAINERS_CTE}
SELECT study_id, specimen_id, specimen_class,
    (receipt_date - collection_date)::INT AS transit_days, specimen_status = 'Rejected' AS rejected
FROM containers WHERE specimen_id IS NOT NULL AND specimen_status IS NOT NULL
    AND receipt_date >= collection_date AND receipt_date >= DATE '2023-07-01'
"""
