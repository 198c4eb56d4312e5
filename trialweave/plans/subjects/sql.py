"""DuckDB SQL reference implementations of the subject jobs, used by tests to verify results."""

from trialweave.plans.sql_terms import (
    CONTAINERS_CTE,
    ENROLLED_CTE,
    RECORDED_STATUSES_CTE,
    RUN_DATE,
    SAMPLES_CTE,
    implied_status,
    timestamp,
)

SUBJECT_STATUS = f"""
WITH {ENROLLED_CTE}, {RECORDED_STATUSES_CTE}, implied AS (
    SELECT study_id, screening_number, {implied_status("visit_name")} AS status
    FROM enrolled LEFT JOIN visits USING (patient_rec_id)
    QUALIFY row_number() OVER (
        PARTITION BY study_id, screening_number
        ORDER BY visit_date DESC NULLS LAST, visit_id DESC NULLS LAST) = 1
)
SELECT s.* EXCLUDE (study_rec_id), p.* EXCLUDE (patient_rec_id, study_rec_id),
    coalesce(r.status, i.status) AS subject_status,
    coalesce(r.source_file_name, 'warehouse') AS file_name,
    coalesce(r.export_date, {RUN_DATE} - 1) AS file_date
FROM studies s
LEFT JOIN subjects p ON p.study_rec_id = s.study_rec_id
LEFT JOIN implied i ON i.study_id = s.study_id AND i.screening_number = p.screening_number
LEFT JOIN recorded r ON r.study_id = s.study_id AND r.screening_number = p.screening_number
"""

SUBJECT_VISITS = """
SELECT study_id,
    row_number() OVER (
        PARTITION BY study_id
        ORDER BY screening_number NULLS FIRST, visit_date NULLS FIRST, visit_name NULLS FIRST
    ) AS row_position,
    screening_number, visit_name, visit_date
FROM studies LEFT JOIN subjects USING (study_rec_id) LEFT JOIN visits USING (patient_rec_id)
"""

ENROLLMENT_SUMMARY = f"""
WITH {ENROLLED_CTE}, flagged AS (
    SELECT study_id, site_country, site_number,
        patient_rec_id IN (
            SELECT patient_rec_id FROM visits WHERE visit_name = 'Randomization Visit') AS passed,
        patient_rec_id IN (
            SELECT patient_rec_id FROM visits WHERE visit_name = 'Screen Failure') AS failed,
        patient_rec_id IN (SELECT patient_rec_id FROM visits) AS visited
    FROM enrolled
)
SELECT CASE grouping(study_id, site_country, site_number)
        WHEN 0 THEN 'site' WHEN 1 THEN 'country' WHEN 3 THEN 'study' ELSE 'total'
    END AS summary_level,
    study_id, site_country, site_number, count(*) AS subject_records,
    count(*) FILTER (passed) AS randomized,
    count(*) FILTER (failed AND NOT passed) AS screen_failed,
    count(*) FILTER (NOT visited) AS without_visits,
    screen_failed / nullif(screen_failed + randomized, 0) AS failure_rate
FROM flagged GROUP BY ROLLUP (study_id, site_country, site_number)
"""

SUBJECT_ATTRIBUTES_WIDE = rf"""
WITH wide AS (
    SELECT source_file_rec_id, origin_rec_id,
        max(attribute_value) FILTER (attribute_name = 'SUBJECT_STATUS') AS subject_status,
        max(attribute_value) FILTER (attribute_name = 'CONSENT_DATE') AS consent,
        max(attribute_value) FILTER (attribute_name = 'WEIGHT_KG') AS weight,
        max(attribute_value) FILTER (attribute_name = 'SMOKING_STATUS') AS smoking_status,
        max(attribute_value) FILTER (attribute_name = 'END_REASON') AS end_reason
    FROM source_attributes GROUP BY ALL
)
SELECT source_file_rec_id, origin_rec_id, source_file_name, screening_number, subject_status,
    {timestamp("consent")}::DATE AS consent_date,
    CASE WHEN regexp_full_match(weight, '\d+(\.\d+)?') THEN weight::DOUBLE END AS weight_kg,
    smoking_status, end_reason
FROM source_subjects LEFT JOIN wide USING (source_file_rec_id, origin_rec_id)
"""

SUBJECT_STATUS_CONFLICTS = f"""
WITH {ENROLLED_CTE}, {RECORDED_STATUSES_CTE}, last_record AS (
    SELECT * FROM recorded WHERE status IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY study_id, screening_number
        ORDER BY export_date DESC NULLS LAST, status DESC) = 1
), history AS (
    SELECT study_id, screening_number, max(visit_date) AS last_visit_date,
        count(*) FILTER (visit_name = 'Randomization Visit') > 0 AS randomized
    FROM enrolled LEFT JOIN visits USING (patient_rec_id)
    WHERE screening_number IS NOT NULL GROUP BY ALL
)
SELECT study_id, screening_number,
    CASE WHEN history.study_id IS NULL THEN 'unknown_subject'
        WHEN status IS NOT NULL AND NOT randomized THEN 'not_randomized'
        WHEN status IS NULL AND randomized THEN 'no_recorded_status'
        WHEN status IN ('Completed', 'Discontinued', 'Consent Withdrawn')
            AND last_visit_date > export_date THEN 'visit_after_end'
    END AS conflict,
    status AS recorded_status, export_date, last_visit_date
FROM last_record FULL JOIN history USING (study_id, screening_number)
WHERE conflict IS NOT NULL
"""

SUBJECT_STATUS_HISTORY = f"""
WITH {RECORDED_STATUSES_CTE}, dated AS (
    SELECT study_id, screening_number, export_date, max(status) AS status FROM recorded
    WHERE status IS NOT NULL AND export_date IS NOT NULL GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY study_id, screening_number ORDER BY export_date)
        - row_number() OVER (PARTITION BY study_id, screening_number, status ORDER BY export_date)
        AS island
    FROM dated
), periods AS (
    SELECT study_id, screening_number, status, island, min(export_date) AS valid_from,
        count(*) AS exports
    FROM islands GROUP BY ALL
)
SELECT study_id, screening_number, valid_from,
    lead(valid_from) OVER (PARTITION BY study_id, screening_number ORDER BY valid_from) AS valid_to,
    status AS subject_status, exports
FROM periods
"""

SUBJECT_SOURCE_COVERAGE = f"""
WITH {ENROLLED_CTE}, {CONTAINERS_CTE}, {SAMPLES_CTE}, mentions AS (
    SELECT study_id, screening_number, 'warehouse' AS origin FROM enrolled
    UNION ALL SELECT study_id, screening_number, 'lab' FROM containers
    UNION ALL SELECT study_id, screening_number, 'repo' FROM samples
    UNION ALL SELECT study_id, screening_id, 'assay' FROM assay_results
)
SELECT study_id, screening_number,
    count(*) FILTER (origin = 'warehouse') AS subject_records,
    count(*) FILTER (origin = 'lab') AS lab_rows,
    count(*) FILTER (origin = 'repo') AS sample_rows,
    count(*) FILTER (origin = 'assay') AS assay_rows,
    CASE subject_records WHEN 0 THEN 'vendor_only' WHEN count(*) THEN 'warehouse_only' ELSE 'both'
    END AS coverage
FROM mentions WHERE study_id IS NOT NULL AND screening_number IS NOT NULL
GROUP BY study_id, screening_number
"""

SUBJECT_IDENTITY_GROUPS = f"""
WITH RECURSIVE {ENROLLED_CTE}, {CONTAINERS_CTE}, {SAMPLES_CTE}, links AS MATERIALIZED (
    SELECT * FROM (
        SELECT study_id, screening_number, patient_number FROM enrolled
        UNION SELECT study_id, screening_number, patient_id FROM containers
        UNION SELECT study_id, screening_number, enrollment_number FROM samples
    ) WHERE screening_number IS NOT NULL AND patient_number IS NOT NULL
), reach AS (
    SELECT study_id, screening_number AS origin, screening_number, patient_number FROM links
    UNION
    SELECT r.study_id, r.origin, b.screening_number, b.patient_number FROM reach r
    JOIN links a ON a.study_id = r.study_id AND a.patient_number = r.patient_number
    JOIN links b ON b.study_id = r.study_id AND b.screening_number = a.screening_number
)
SELECT study_id, origin AS screening_number, min(reach.screening_number) AS group_id,
    count(DISTINCT reach.screening_number) AS screening_numbers,
    count(DISTINCT patient_number) AS patient_numbers, count(*) > 1 AS is_tangled
FROM reach GROUP BY study_id, origin
"""

VISITS_WITHOUT_SPECIMENS = f"""
WITH {ENROLLED_CTE}, {CONTAINERS_CTE}
SELECT visit_id, study_id, screening_number, visit_name, visit_date,
    max(collection_date) FILTER (collection_date < visit_date) AS previous_collection,
    min(collection_date) FILTER (collection_date > visit_date) AS next_collection
FROM visits JOIN enrolled USING (patient_rec_id)
LEFT JOIN containers USING (study_id, screening_number)
WHERE visit_date IS NOT NULL AND screening_number IS NOT NULL
    AND visit_name IS DISTINCT FROM 'Screen Failure'
GROUP BY ALL HAVING count(*) FILTER (abs(collection_date - visit_date) <= 3) = 0
"""

VISIT_SCHEDULE_ADHERENCE = f"""
WITH {ENROLLED_CTE}, made AS (
    SELECT study_id, screening_number, visit_name, visit_date
    FROM enrolled JOIN visits USING (patient_rec_id)
    WHERE screening_number IS NOT NULL AND visit_date IS NOT NULL
), planned AS (
    SELECT study_id, screening_number, 'Week ' || n AS visit_name,
        min(visit_date) + 7 * n AS due_date
    FROM made, unnest([2, 4, 8, 12, 16, 20, 24, 32, 40, 48, 52]) AS weeks(n)
    WHERE made.visit_name = 'Randomization Visit' GROUP BY study_id, screening_number, n
), nearest AS (
    SELECT *, (visit_date - due_date)::INT AS days_off
    FROM planned LEFT JOIN made USING (study_id, screening_number, visit_name)
    QUALIFY row_number() OVER (
        PARTITION BY study_id, screening_number, visit_name ORDER BY abs(days_off), visit_date) = 1
)
SELECT *, CASE WHEN days_off < -3 THEN 'early' WHEN days_off <= 3 THEN 'in_window'
    WHEN days_off > 3 THEN 'late'
    WHEN EXISTS (FROM made m WHERE m.study_id = n.study_id AND m.visit_name = 'Early Termination'
        AND m.screening_number = n.screening_number AND m.visit_date <= due_date + 3) THEN 'ended'
    WHEN due_date + 3 < {RUN_DATE} THEN 'missed' ELSE 'pending' END AS outcome
FROM nearest n
"""
