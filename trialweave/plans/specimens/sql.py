"""DuckDB SQL reference implementations of the specimen jobs, used to verify them in tests."""

from trialweave.plans.sql_terms import (
    CONTAINERS_CTE,
    ENROLLED_CTE,
    LOWER,
    RECORDED_STATUSES_CTE,
    RUN_DATE,
    SAMPLES_CTE,
    UPPER,
)

SAMPLE_LIST_LOAD = f"""
WITH {SAMPLES_CTE} SELECT * EXCLUDE (file_path, file_modified, file_number, age) FROM samples
"""

_TYPED_CTE = f"""typed AS (
    SELECT *, CASE WHEN sample_type = 'Nasal Swab' THEN 3
        WHEN sample_type IN ('Serum', 'Bronchosorption') THEN 2
        WHEN sample_type IN ('Blood', 'Epithelial Brushing', 'Urine', 'Endobronchial Biopsy') THEN 1
    END AS levels
    FROM ({SAMPLE_LIST_LOAD})
)"""

_ALIQUOT_COLUMNS = """sample_id barcode parent_barcode sample_type sample_status received_by received_date
    storage_location""".split()
_ROOT_COLUMNS = [
    "visit_name",
    "enrollment_number",
    "screening_number",
    *_ALIQUOT_COLUMNS,
    "file_name",
    "file_date",
]
_LEVEL_SELECT_LIST = ", ".join(
    f"{level}.{name} AS {level}_{name}"
    for level, names in (
        ("l1", _ROOT_COLUMNS),
        ("l2", _ALIQUOT_COLUMNS),
        ("l3", _ALIQUOT_COLUMNS),
    )
    for name in names
)

SPECIMEN_LINEAGE = f"""
WITH {_TYPED_CTE}
SELECT l1.study_id, {_LEVEL_SELECT_LIST} FROM typed l1
LEFT JOIN typed l2 ON l2.levels >= 2 AND l2.study_id = l1.study_id
    AND l2.sample_type = l1.sample_type AND l2.parent_barcode = l1.barcode
LEFT JOIN typed l3 ON l3.levels >= 3 AND l3.study_id = l2.study_id
    AND l3.sample_type = l2.sample_type AND l3.parent_barcode = l2.barcode
WHERE l1.parent_barcode IS NULL AND l1.levels IS NOT NULL
"""

LINEAGE_EXCLUSIONS = f"""
WITH RECURSIVE {_TYPED_CTE}, placed AS (
    SELECT study_id, sample_type, barcode, 1 AS step FROM typed WHERE parent_barcode IS NULL
    UNION
    SELECT study_id, sample_type, t.barcode, step + 1
    FROM placed p JOIN typed t USING (study_id, sample_type)
    WHERE t.parent_barcode = p.barcode AND step < levels
)
SELECT study_id, sample_id, barcode, parent_barcode, sample_type,
    CASE WHEN levels IS NULL THEN 'unlisted_type'
        WHEN NOT EXISTS (FROM typed p WHERE p.study_id = t.study_id
            AND p.barcode = t.parent_barcode) THEN 'parent_missing'
        WHEN NOT EXISTS (FROM typed p WHERE p.study_id = t.study_id AND p.barcode = t.parent_barcode
            AND p.sample_type = t.sample_type) THEN 'parent_other_type'
        ELSE 'out_of_reach' END AS reason
FROM typed t
WHERE levels IS NULL OR parent_barcode IS NOT NULL AND NOT EXISTS (
    FROM placed p WHERE p.study_id = t.study_id AND p.sample_type = t.sample_type
        AND p.barcode = t.parent_barcode AND p.step < t.levels)
"""

ALIQUOT_AVAILABILITY = f"""
WITH {SAMPLES_CTE}
SELECT study_id, sample_type, string_split(storage_location, '/')[1] AS freezer,
    count(DISTINCT barcode) AS aliquots, min(received_date) AS oldest_received
FROM samples s
WHERE barcode IS NOT NULL AND sample_status = 'Available' AND NOT EXISTS (
    FROM samples c WHERE c.study_id = s.study_id AND c.parent_barcode = s.barcode)
GROUP BY ALL
"""

_LINKS_CTE = f"""{SAMPLES_CTE}, links AS MATERIALIZED (
    SELECT DISTINCT study_id, barcode, parent_barcode FROM samples WHERE barcode IS NOT NULL
)"""

LINEAGE_FULL_DEPTH = f"""
WITH RECURSIVE {_LINKS_CTE}, paths AS (
    SELECT study_id, barcode, [barcode] AS trail FROM links WHERE parent_barcode IS NULL
    UNION ALL
    SELECT study_id, l.barcode, list_append(trail, l.barcode)
    FROM paths p JOIN links l USING (study_id)
    WHERE l.parent_barcode = p.barcode AND NOT list_contains(trail, l.barcode)
)
SELECT study_id, barcode, trail[1] AS root_barcode, (len(trail) - 1)::INT AS generations
FROM links LEFT JOIN paths USING (study_id, barcode)
QUALIFY row_number() OVER (PARTITION BY study_id, barcode ORDER BY generations, root_barcode) = 1
"""

LINEAGE_CYCLES = f"""
WITH RECURSIVE {_LINKS_CTE}, reach AS (
    SELECT study_id, barcode, parent_barcode AS ancestor FROM links
    UNION
    SELECT study_id, r.barcode, l.parent_barcode
    FROM reach r JOIN links l USING (study_id) WHERE l.barcode = r.ancestor
)
SELECT study_id, up.barcode, min(up.ancestor) AS cycle_id, count(*) AS cycle_size
FROM reach up JOIN reach back USING (study_id)
WHERE back.barcode = up.ancestor AND back.ancestor = up.barcode GROUP BY ALL
"""

CONSENT_WITHDRAWAL_RECALL = f"""
WITH RECURSIVE {_LINKS_CTE}, {RECORDED_STATUSES_CTE}, recalled AS (
    SELECT study_id, screening_number, barcode
    FROM samples JOIN recorded USING (study_id, screening_number)
    WHERE status = 'Consent Withdrawn' AND barcode IS NOT NULL
    UNION
    SELECT study_id, screening_number, l.barcode
    FROM recalled r JOIN links l USING (study_id) WHERE l.parent_barcode = r.barcode
)
SELECT study_id, r.screening_number, barcode,
    count(*) FILTER (s.screening_number = r.screening_number) > 0 AS is_labelled,
    count(*) FILTER (sample_status = 'Available') > 0 AS is_available
FROM recalled r JOIN samples s USING (study_id, barcode) GROUP BY ALL
"""

SPECIMEN_RECONCILIATION = f"""
WITH {CONTAINERS_CTE}, {SAMPLES_CTE}, lab AS (
    SELECT study_id, specimen_id, count(*) AS n, min(screening_number) AS subject
    FROM containers WHERE specimen_id IS NOT NULL GROUP BY ALL
), repo AS (
    SELECT study_id, barcode AS specimen_id, count(*) AS n, min(screening_number) AS subject
    FROM roots WHERE barcode IS NOT NULL GROUP BY ALL
)
SELECT study_id, specimen_id, coalesce(lab.n, 0) AS lab_rows, coalesce(repo.n, 0) AS repo_rows,
    lab.subject AS lab_screening_number, repo.subject AS repo_screening_number,
    CASE WHEN repo.n IS NULL THEN 'lab_only' WHEN lab.n IS NULL THEN 'repo_only'
        WHEN lab.subject <> repo.subject THEN 'subject_mismatch' ELSE 'matched' END AS outcome
FROM lab FULL JOIN repo USING (study_id, specimen_id)
"""

VISIT_COUNT_RECONCILIATION = f"""
WITH {CONTAINERS_CTE}, {SAMPLES_CTE}, lab AS (
    SELECT study_id, screening_number, translate(visit_description, {LOWER}, {UPPER}) AS visit,
        count(*) AS n
    FROM containers WHERE shipped_to = 'Central Biorepository' GROUP BY ALL
), repo AS (
    SELECT study_id, screening_number, translate(visit_name, {LOWER}, {UPPER}) AS visit,
        count(*) AS n
    FROM roots GROUP BY ALL
)
SELECT coalesce(lab.study_id, repo.study_id) AS study_id,
    coalesce(lab.screening_number, repo.screening_number) AS screening_number,
    coalesce(lab.visit, repo.visit) AS visit_label, coalesce(lab.n, 0) AS shipped_rows,
    coalesce(repo.n, 0) AS received_rows, shipped_rows - received_rows AS shortfall
FROM lab FULL JOIN repo ON lab.study_id = repo.study_id
    AND lab.visit IS NOT DISTINCT FROM repo.visit
    AND lab.screening_number IS NOT DISTINCT FROM repo.screening_number
"""

OVERDUE_SHIPMENTS = f"""
WITH {CONTAINERS_CTE}, {SAMPLES_CTE}
SELECT study_id, specimen_id, min(screening_number) AS screening_number,
    min(shipped_time)::DATE AS shipped_date, ({RUN_DATE} - shipped_date - 14)::INT AS days_overdue
FROM containers c
WHERE shipped_to = 'Central Biorepository' AND specimen_id IS NOT NULL AND shipped_time IS NOT NULL
    AND NOT EXISTS (FROM samples s WHERE s.study_id = c.study_id AND s.barcode = c.specimen_id)
GROUP BY study_id, specimen_id HAVING days_overdue > 0
"""

SPECIMEN_TURNAROUND = f"""
WITH {CONTAINERS_CTE}, {SAMPLES_CTE}, journeys AS (
    SELECT c.study_id, specimen_id, min(collection_date) AS collected, min(receipt_date) AS at_lab,
        min(shipped_time)::DATE AS shipped, min(received_date) AS at_repo
    FROM containers c LEFT JOIN roots r ON r.study_id = c.study_id AND r.barcode = c.specimen_id
    WHERE specimen_id IS NOT NULL GROUP BY ALL
), legs AS (
    SELECT study_id, 'site_to_lab' AS leg, collected AS began, at_lab - collected AS took
    FROM journeys
    UNION ALL SELECT study_id, 'at_lab', at_lab, shipped - at_lab FROM journeys
    UNION ALL SELECT study_id, 'lab_to_repo', shipped, at_repo - shipped FROM journeys
)
SELECT study_id, leg, date_trunc('month', began)::DATE AS start_month, count(*) AS specimens,
    avg(took) AS mean_days,
    list(took ORDER BY took)[(count(*) + 1) // 2]::INT AS median_days,
    list(took ORDER BY took)[(9 * count(*) + 9) // 10]::INT AS p90_days,
    max(took)::INT AS max_days
FROM legs WHERE took >= 0 GROUP BY ALL
"""

# DuckDB computes edit distance over bytes, so this query is correct only for ASCII barcodes.
BARCODE_TYPO_CANDIDATES = f"""
WITH {CONTAINERS_CTE}, {SAMPLES_CTE}, stray AS (
    SELECT * FROM roots r
    ANTI JOIN containers c ON c.study_id = r.study_id AND c.specimen_id = r.barcode
), unclaimed AS (
    SELECT * FROM containers c
    ANTI JOIN roots r ON c.study_id = r.study_id AND c.specimen_id = r.barcode
)
SELECT study_id, barcode, specimen_id,
    count(*) FILTER (stray.screening_number = unclaimed.screening_number) > 0 AS same_subject,
    count(*) OVER (PARTITION BY study_id, barcode) AS candidates
FROM stray JOIN unclaimed USING (study_id) WHERE levenshtein(barcode, specimen_id) = 1
GROUP BY study_id, barcode, specimen_id
"""

TESTING_PICK_LIST = f"""
WITH {CONTAINERS_CTE}, {SAMPLES_CTE}, {RECORDED_STATUSES_CTE}, origins AS (
    SELECT study_id, specimen_id AS root_barcode, min(screening_number) AS screening_number,
        min(visit_code) AS visit_code
    FROM containers c WHERE c.screening_number IS NOT NULL AND c.visit_code IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT (c.screening_number, c.visit_code)) = 1
), tubes AS (
    SELECT study_id, sample_type, barcode, received_date, storage_location FROM samples s
    WHERE sample_status = 'Available' AND sample_type IS NOT NULL AND storage_location IS NOT NULL
        AND NOT EXISTS (
            FROM samples c WHERE c.study_id = s.study_id AND c.parent_barcode = s.barcode)
), chosen AS (
    SELECT study_id, screening_number, visit_code, sample_type, barcode, root_barcode,
        received_date, storage_location, count(DISTINCT barcode) OVER request - 1 AS spare_tubes
    FROM tubes JOIN ({LINEAGE_FULL_DEPTH}) USING (study_id, barcode)
    JOIN origins USING (study_id, root_barcode)
    ANTI JOIN ({CONSENT_WITHDRAWAL_RECALL}) USING (study_id, barcode)
    ANTI JOIN (FROM recorded WHERE status = 'Consent Withdrawn') USING (study_id, screening_number)
    WINDOW request AS (PARTITION BY study_id, screening_number, visit_code, sample_type)
    QUALIFY row_number() OVER (
        request ORDER BY received_date NULLS LAST, barcode, storage_location) = 1
)
SELECT *, row_number() OVER (
    PARTITION BY study_id ORDER BY storage_location, barcode, sample_type) AS pick_order
FROM chosen
"""

SPECIMEN_SUBJECT_RECOVERY = f"""
WITH RECURSIVE {CONTAINERS_CTE}, {_LINKS_CTE}, {ENROLLED_CTE}, specimens AS MATERIALIZED (
    SELECT study_id, specimen_id, screening_number AS number, patient_id AS patient_number
    FROM containers WHERE specimen_id IS NOT NULL
    UNION
    SELECT study_id, barcode, screening_number, enrollment_number
    FROM samples WHERE barcode IS NOT NULL
), unlabelled AS (
    SELECT study_id, specimen_id FROM specimens GROUP BY ALL HAVING count(number) = 0
), own AS MATERIALIZED (
    SELECT study_id, specimen_id AS reached, number FROM specimens WHERE number IS NOT NULL
    UNION
    SELECT study_id, specimen_id, screening_number
    FROM unlabelled JOIN specimens USING (study_id, specimen_id)
    JOIN enrolled USING (study_id, patient_number) WHERE screening_number IS NOT NULL
), ways AS (
    SELECT study_id, specimen_id, specimen_id AS reached, [specimen_id] AS trail FROM unlabelled
    UNION ALL
    SELECT study_id, specimen_id, parent_barcode, list_append(trail, parent_barcode)
    FROM ways ANTI JOIN own USING (study_id, reached) JOIN links USING (study_id)
    WHERE barcode = reached AND NOT list_contains(trail, parent_barcode)
), nearest AS (
    SELECT study_id, specimen_id, number, (len(trail) - 1)::INT AS steps
    FROM ways JOIN own USING (study_id, reached)
    QUALIFY rank() OVER (PARTITION BY study_id, specimen_id ORDER BY steps) = 1
)
SELECT study_id, specimen_id, if(count(DISTINCT number) = 1, min(number), NULL) AS screening_number,
    CASE WHEN steps = 0 THEN 'patient_number' WHEN steps > 0 THEN 'ancestor'
        ELSE 'none' END AS basis,
    steps AS generations, count(DISTINCT number) AS candidates
FROM unlabelled LEFT JOIN nearest USING (study_id, specimen_id)
GROUP BY study_id, specimen_id, steps
"""
