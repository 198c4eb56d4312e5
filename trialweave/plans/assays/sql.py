"""DuckDB SQL reference implementations of the assay jobs, used as expected results in tests."""

from trialweave.plans.sql_terms import (
    CONTAINERS_CTE,
    ENROLLED_CTE,
    clean_id,
    null_if_missing_sql,
)

_NUMERIC_ASSAYS = (
    """cd3 cd4 cd8 cd20 cd68 foxp3 ki67 granzyme_b tumor_pct necrosis_pct h_score
    rna_yield""".split()
)
_TEXT_ASSAYS = ["pdl1", "her2", "il6", "msi"]


def _finite_values_sql(source_query: str) -> str:
    return f"""
    SELECT * FROM ({source_query}) UNPIVOT (amount FOR assay IN ({", ".join(_NUMERIC_ASSAYS)}))
    WHERE isfinite(amount)"""


# The values whose quantiles approx_assay_quantiles estimates.
FINITE_VALUES = (
    f"SELECT study_id, assay, amount FROM ({_finite_values_sql('FROM assay_results')})"
)

_DISTINCT_VALUES = _finite_values_sql("SELECT DISTINCT * FROM assay_results")

_CELLS = ", ".join(
    [
        f"['{name}', if(isnan({name}), NULL, replace({name}::VARCHAR, 'inf', 'Infinity'))]"
        for name in _NUMERIC_ASSAYS
    ]
    + [f"['{name}', {name}]" for name in _TEXT_ASSAYS]
)

ASSAY_UNPIVOT = f"""
WITH listed AS (
    SELECT *, [c FOR c IN [{_CELLS}] IF c[2] NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN')] AS cells
    FROM assay_results
)
SELECT vendor_id, study_id, sample_id, patient_id, screening_id, protocol_site, visit_code,
    cell[1] AS assay, cell[2] AS assay_result
FROM (SELECT *, unnest(if(cells = [], [NULL], cells)) AS cell FROM listed)
"""

ASSAY_SUMMARY_BY_ARM = f"""
WITH {ENROLLED_CTE}, arms AS (
    SELECT study_id, screening_number AS screening_id, arm_name FROM enrolled
    QUALIFY patient_rec_id = max(patient_rec_id) OVER (PARTITION BY study_id, screening_number)
)
SELECT study_id, arm_name, visit_code, assay, count(*) AS results, avg(amount) AS mean_value,
    median(amount) AS median_value, min(amount) AS min_value, max(amount) AS max_value
FROM ({_DISTINCT_VALUES}) LEFT JOIN arms USING (study_id, screening_id) GROUP BY ALL
"""

ASSAY_CHANGE_FROM_BASELINE = f"""
WITH levels AS (
    SELECT study_id, screening_id, visit_code, assay, avg(amount) AS mean FROM ({_DISTINCT_VALUES})
    WHERE study_id IS NOT NULL AND screening_id IS NOT NULL GROUP BY ALL
)
SELECT study_id, screening_id, v.visit_code, assay, b.mean AS baseline_level, v.mean AS visit_level,
    v.mean / nullif(b.mean, 0) AS fold_change
FROM levels v
LEFT JOIN (FROM levels WHERE visit_code = 'SCR') b USING (study_id, screening_id, assay)
WHERE v.visit_code <> 'SCR'
"""

ASSAY_RESULT_TRACING = f"""
WITH {CONTAINERS_CTE}, tested AS (
    SELECT row_number() OVER () AS number, {null_if_missing_sql("vendor_id")} AS vendor_id,
        {null_if_missing_sql("study_id")} AS study_id, {clean_id("sample_id")} AS sample_id,
        {clean_id("screening_id")} AS screening_id, {null_if_missing_sql("visit_code")} AS visit_code
    FROM assay_results
), ever AS (SELECT DISTINCT study_id, specimen_id AS sample_id, true AS seen FROM all_containers)
SELECT vendor_id, t.study_id, sample_id, screening_id, t.visit_code,
    min(c.screening_number) AS lab_screening_number, min(c.visit_code) AS lab_visit_code,
    min(c.collection_date) AS collection_date,
    CASE WHEN t.study_id IS NULL OR sample_id IS NULL THEN 'unidentified'
        WHEN count(c.specimen_id) = 0 THEN if(seen, 'withdrawn', 'unknown_specimen')
        WHEN bool_or(c.screening_number <> screening_id) THEN 'subject_mismatch'
        WHEN bool_or(c.visit_code <> t.visit_code) THEN 'visit_mismatch'
        WHEN bool_or(specimen_status = 'Rejected') THEN 'rejected_specimen'
        ELSE 'traced' END AS outcome
FROM (FROM tested LEFT JOIN ever USING (study_id, sample_id)) t
LEFT JOIN containers c ON c.study_id = t.study_id AND c.specimen_id = t.sample_id
GROUP BY number, vendor_id, t.study_id, sample_id, screening_id, t.visit_code, seen
"""
