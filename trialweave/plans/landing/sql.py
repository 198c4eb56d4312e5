"""DuckDB SQL reference implementations of the landing-zone jobs, used to verify them in tests."""

from trialweave.plans.sql_terms import (
    LOWER,
    RUN_DATE,
    UPPER,
    clean_id,
    file_date,
    file_name,
    null_if_missing_sql,
    timestamp,
)

_FILES_CTE = """dataset_files AS (
    SELECT *, regexp_extract(file_path, '^[^/]*/[^/]*') AS dataset FROM landing_files
    WHERE len(string_split(file_path, '/')) = 3
)"""

_SNAPSHOT_CTES = r"""split_files AS (
    SELECT *, row_number() OVER (
            PARTITION BY dataset ORDER BY modified_at DESC, file_path DESC) = 1 AS is_current,
        [[if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
            FOR cell IN regexp_extract_all(
                regexp_replace(line, '\r$', '') || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
        FOR line IN regexp_extract_all(
            regexp_replace(coalesce(file_text, ''), '^\x{FEFF}', ''), '(?:"[^"]*"|[^\n])+')
        IF line <> chr(13)] AS grid
    FROM dataset_files WHERE ends_with(file_path, '.csv')
), snapshots AS MATERIALIZED (SELECT *, coalesce(grid[1], []) AS labels FROM split_files),
header_cells AS (
    SELECT dataset, file_path, is_current, generate_subscripts(labels, 1)::INT AS label_position,
        unnest(labels) AS label
    FROM snapshots
), records AS (
    SELECT dataset, file_path, is_current, labels,
        generate_subscripts(grid[2:], 1) AS record_number, unnest(grid[2:]) AS cells
    FROM snapshots
)"""


def _standard_name_sql(name: str) -> str:
    return rf"regexp_replace({name}, '^((Samples?|Specimens?|Assays|Study)\.)*', '')"


def _json_string_sql(key: str) -> str:
    return f"CASE WHEN json_type(entry, '$.{key}') = 'VARCHAR' THEN entry ->> '$.{key}' END"


_RULE_CTES = f"""rule_files AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(file_text) THEN json_extract(file_text, '$[*]') END AS entries
    FROM dataset_files WHERE ends_with(file_path, '.json')
), rules AS MATERIALIZED (
    SELECT dataset, file_path, modified_at, rule_number, {_json_string_sql("op")} AS operation,
        {_json_string_sql("oldColumnName")} AS old_name, {_json_string_sql("newColumnName")} AS new_name,
        {_standard_name_sql("new_name")} AS standard_name,
        row_number() OVER (PARTITION BY dataset ORDER BY file_path, rule_number) AS place
    FROM (
        SELECT *, generate_subscripts(entries, 1)::INT AS rule_number, unnest(entries) AS entry
        FROM rule_files WHERE list_bool_and([json_type(e) = 'OBJECT' FOR e IN entries]))
), renames AS (SELECT * FROM rules WHERE old_name IS NOT NULL AND new_name IS NOT NULL),
final_renames AS (
    SELECT * FROM renames r ANTI JOIN renames later
        ON later.dataset = r.dataset AND later.old_name = r.new_name AND later.place > r.place
)"""

# Defines the snapshots, header_cells and records CTEs.
FILE_AND_SNAPSHOT_CTES = f"{_FILES_CTE}, {_SNAPSHOT_CTES}"
_FILE_AND_RULE_CTES = f"{_FILES_CTE}, {_RULE_CTES}"
_SNAPSHOT_AND_RULE_CTES = f"{FILE_AND_SNAPSHOT_CTES}, {_RULE_CTES}"


def cell(label: str) -> str:
    """Return SQL that selects a record's value in column ``label``, or null if it is missing."""
    return null_if_missing_sql(f"cells[list_position(labels, '{label}')]")


NEWEST_FILE_PER_DATASET = f"""
WITH {FILE_AND_SNAPSHOT_CTES}, datasets AS (
    SELECT DISTINCT regexp_extract(file_path, '^[^/]*/[^/]*') AS dataset FROM landing_files
    WHERE len(string_split(file_path, '/')) >= 3
)
SELECT dataset, (SELECT count(*) FROM snapshots s WHERE s.dataset = datasets.dataset) AS snapshots,
    file_path, {file_name("file_path")} AS file_name, {file_date("file_path")} AS file_date,
    modified_at
FROM datasets LEFT JOIN (FROM snapshots WHERE is_current) USING (dataset)
"""

DATASET_DELIVERY_REPORT = f"""
WITH {FILE_AND_SNAPSHOT_CTES}, steps AS (
    SELECT dataset, modified_at, file_text = lag(file_text) OVER earlier AS resent,
        {file_date("file_path")} < max({file_date("file_path")}) OVER earlier AS late,
        modified_at::DATE - lag(modified_at::DATE) OVER earlier AS gap
    FROM snapshots WINDOW earlier AS (PARTITION BY dataset ORDER BY modified_at, file_path)
)
SELECT dataset, count(*) AS deliveries, count(*) FILTER (resent) AS unchanged_resends,
    count(*) FILTER (late) AS out_of_order, max(gap)::INT AS longest_gap_days,
    ({RUN_DATE} - max(modified_at)::DATE)::INT AS days_since_last, days_since_last > 30 AS is_stale
FROM steps GROUP BY dataset
"""

INPUT_MANIFESTS = rf"""
WITH {FILE_AND_SNAPSHOT_CTES}, matched AS (
    SELECT file_path, {file_name("file_path")} AS file_name, stem, original_name,
        file_path = max(file_path) OVER (PARTITION BY stem) AS is_last
    FROM snapshots
    JOIN (VALUES ('cytokine', 'il6_<DATE> or il-6_<DATE>'), ('idmap', 'pt-id_<DATE>'),
        ('reaction', 'irr_<DATE>'), ('dosing', 'dose_<DATE>')) templates(stem, original_name)
        ON regexp_full_match({file_name("file_path")}, stem || '_\d{{8}}\.csv')
    WHERE is_current
)
SELECT manifest, file_path, file_name, original_name, EXISTS (
    FROM landing_files marker WHERE marker.file_path = 'status/' || manifest || '.done'
        AND modified_at::DATE = {RUN_DATE}) AS written
FROM (SELECT 'cytokine' AS manifest, * FROM matched WHERE is_last
    UNION ALL SELECT 'flow', * FROM matched WHERE NOT (is_last AND stem = 'cytokine'))
"""

CSV_HEADER_LABELS = f"WITH {FILE_AND_SNAPSHOT_CTES} SELECT file_path, label_position, label FROM header_cells"

_AUDITED_CTES = f"""{FILE_AND_SNAPSHOT_CTES}, audited AS (
    SELECT * FROM snapshots
    JOIN (VALUES ('inventory', '_inv'), ('results', '_res')) kinds(dataset_kind, mark)
        ON contains(lower(dataset), mark)
    WHERE is_current AND contains(lower(dataset), '_h')
)"""

HEADER_COLUMN_COUNTS = f"""
WITH {_AUDITED_CTES}
SELECT dataset_kind, dataset, file_path, len(labels)::INT AS column_count FROM audited
"""

HEADER_LABEL_COUNTS = f"""
WITH {_AUDITED_CTES}
SELECT dataset_kind, label, count(*) AS occurrences
FROM audited JOIN header_cells USING (file_path) GROUP BY ALL
"""

HEADER_DRIFT_HISTORY = f"""
WITH {FILE_AND_SNAPSHOT_CTES}, steps AS (
    SELECT file_path, dataset, labels, lag(file_path) OVER earlier AS previous_path,
        lag(labels) OVER earlier AS former
    FROM snapshots WHERE labels <> []
    WINDOW earlier AS (PARTITION BY dataset ORDER BY modified_at, file_path)
)
SELECT file_path, dataset, previous_path,
    CASE WHEN list_sort(labels) = list_sort(former) THEN 'order'
        WHEN list_has_all(labels, former) AND list_has_all(former, labels) THEN 'repeats'
        ELSE 'labels' END AS change_kind,
    list_sort(list_distinct([l FOR l IN labels IF NOT list_contains(former, l)])) AS added_labels,
    list_sort(list_distinct([l FOR l IN former IF NOT list_contains(labels, l)])) AS removed_labels
FROM steps WHERE labels <> former
"""

LABEL_SPELLING_VARIANTS = rf"""
WITH {FILE_AND_SNAPSHOT_CTES}, counted AS (
    SELECT label, regexp_replace(
            translate(label, {UPPER}, {LOWER}), '[^a-z0-9\x{{80}}-\x{{10FFFF}}]', '', 'g'
        ) AS label_key, count(*) AS occurrences
    FROM header_cells WHERE is_current GROUP BY label
)
SELECT *, first(label) OVER (PARTITION BY label_key ORDER BY occurrences DESC, label) AS usual_label
FROM counted WHERE label_key <> '' QUALIFY count(*) OVER (PARTITION BY label_key) > 1
"""

# All candidate pairs for approx_nearest_header, with their exact Jaccard similarity.
HEADER_SIMILARITIES = f"""
WITH {_SNAPSHOT_AND_RULE_CTES}, label_sets AS (
    SELECT dataset, list(DISTINCT translate(label, {UPPER}, {LOWER})) AS members,
        dataset IN (SELECT dataset FROM renames) AS is_donor
    FROM header_cells WHERE is_current GROUP BY dataset
)
SELECT s.dataset, d.dataset AS donor_dataset,
    len(list_intersect(s.members, d.members)) / len(list_distinct(s.members || d.members))
        AS similarity
FROM label_sets s JOIN label_sets d ON d.is_donor AND NOT s.is_donor
"""

RULE_FILE_ENTRIES = f"""
WITH {_FILE_AND_RULE_CTES} SELECT file_path, rule_number, operation, old_name, new_name FROM rules
"""

RULE_FILE_PROBLEMS = rf"""
WITH {_FILE_AND_RULE_CTES}
SELECT dataset, file_path,
    CASE WHEN file_text IS NULL THEN 'not_text'
        WHEN regexp_full_match(file_text, '\s*') THEN 'empty'
        WHEN NOT json_valid(file_text) THEN 'not_json' ELSE 'not_an_array_of_objects' END AS problem
FROM rule_files ANTI JOIN rules USING (file_path)
WHERE NOT regexp_full_match(coalesce(file_text, ''), '\s*\[\s*\]\s*')
"""

RENAME_AUDIT = f"""
WITH {_FILE_AND_RULE_CTES}
SELECT DISTINCT old_name, standard_name AS new_name FROM rules
WHERE standard_name IS NOT NULL
    AND contains(lower(dataset), '_h') AND contains(lower(dataset), '_inv')
"""

RENAME_CHAIN_RESOLUTION = f"""
WITH RECURSIVE {_FILE_AND_RULE_CTES}, walk AS (
    SELECT DISTINCT dataset, old_name, old_name AS called, 0::BIGINT AS place, 0 AS applied
    FROM renames
    UNION ALL
    SELECT dataset, w.old_name, coalesce(CASE WHEN r.old_name = called THEN new_name END, called),
        r.place, applied + if(r.old_name = called AND new_name IS NOT NULL, 1, 0)
    FROM walk w JOIN rules r USING (dataset) WHERE r.place = w.place + 1
)
SELECT dataset, old_name, {_standard_name_sql("arg_max(called, place)")} AS final_name,
    max(applied) AS renames_applied
FROM walk GROUP BY ALL
"""

RENAME_CONFLICTS = f"""
WITH {_FILE_AND_RULE_CTES}, pairs AS (
    SELECT old_name, standard_name, count(DISTINCT dataset) AS datasets,
        min(dataset) AS first_dataset
    FROM final_renames GROUP BY ALL
)
SELECT *,
    row_number() OVER (PARTITION BY old_name ORDER BY datasets DESC, standard_name) = 1 AS is_usual
FROM pairs QUALIFY count(*) OVER (PARTITION BY old_name) > 1
"""

RULE_COVERAGE = f"""
WITH {_SNAPSHOT_AND_RULE_CTES}, delivered AS (SELECT dataset, label FROM header_cells WHERE is_current), findings AS (
    SELECT *, 'no_rule' AS finding
    FROM (SELECT * FROM delivered EXCEPT SELECT dataset, old_name FROM renames)
    UNION ALL
    SELECT *, 'no_column' FROM (SELECT dataset, old_name FROM renames
        EXCEPT SELECT * FROM delivered EXCEPT SELECT dataset, new_name FROM rules)
)
SELECT * FROM findings
WHERE dataset IN (SELECT dataset FROM snapshots INTERSECT SELECT dataset FROM renames)
"""

LABEL_SYNONYM_GROUPS = f"""
WITH RECURSIVE {_FILE_AND_RULE_CTES}, links AS MATERIALIZED (
    SELECT * FROM (SELECT old_name AS near, standard_name AS far FROM renames
        UNION SELECT standard_name, old_name FROM renames)
), reach AS (
    SELECT near AS column_name, near FROM links
    UNION SELECT column_name, far FROM reach JOIN links USING (near)
)
SELECT column_name, min(near) AS group_id, count(*) AS group_size,
    column_name IN (SELECT standard_name FROM renames) AS is_target
FROM reach GROUP BY column_name
"""

# Training and prediction examples for label_mapping_model.
MAPPING_EXAMPLES = f"""
WITH {_FILE_AND_RULE_CTES}
SELECT file_path, rule_number, old_name, standard_name,
    modified_at < DATE '2023-07-01' AS in_training
FROM final_renames
"""

LANDING_CONFORMANCE = f"""
WITH {FILE_AND_SNAPSHOT_CTES}, counted AS (
    SELECT file_path, count(*) AS n, count(DISTINCT cells) AS different,
        count(*) FILTER (len(cells) <> len(labels)) AS ragged
    FROM records GROUP BY file_path
)
SELECT file_path, len(labels)::INT AS column_count, coalesce(n, 0) AS record_count,
    len([l FOR l IN labels IF replace(l, ' ', '') = ''])::INT AS blank_labels,
    (len(labels) - len(list_distinct(labels)))::INT AS repeated_labels,
    coalesce(ragged, 0) AS ragged_records, coalesce(n - different, 0) AS repeated_records,
    {file_date("file_path")} IS NOT NULL AS has_file_date,
    has_file_date AND record_count > 0 AND blank_labels + repeated_labels + ragged_records = 0
        AS conforms
FROM snapshots LEFT JOIN counted USING (file_path)
"""

LANDING_COLUMN_PROFILE = rf"""
WITH {FILE_AND_SNAPSHOT_CTES}, under AS (
    SELECT label, file_path, record_number, {null_if_missing_sql("cells[label_position]")} AS found
    FROM header_cells h LEFT JOIN records USING (file_path) WHERE h.is_current
)
SELECT label, count(DISTINCT file_path) AS datasets, count(record_number) AS cells,
    count(record_number) - count(found) AS missing_cells, count(DISTINCT found) AS distinct_values,
    count(*) FILTER (regexp_full_match(found, '-?\d+(\.\d+)?')) AS numeric_cells,
    count({timestamp("found")}) AS date_cells, max(length(found))::INT AS max_length
FROM under GROUP BY label
"""

INVENTORY_FILES_UNION = f"""
WITH {FILE_AND_SNAPSHOT_CTES}, inventory AS (
    SELECT *, [list_position(labels, l) FOR l IN [
        'Specimen ID', 'Study ID', 'Screening ID', 'Visit Code', 'Received Date', 'Status'
    ]] AS taken
    FROM records WHERE contains(lower(dataset), '_inv')
)
SELECT file_path, record_number, {file_name("file_path")} AS file_name,
    {file_date("file_path")} AS file_date, {cell("Specimen ID")} AS specimen_id,
    {cell("Study ID")} AS study_id, {cell("Screening ID")} AS screening_id,
    {cell("Visit Code")} AS visit_code, {cell("Received Date")} AS received_date,
    {cell("Status")} AS specimen_status,
    list_count([{null_if_missing_sql("cells[i]")} FOR i IN range(1, len(labels) + 1)
        IF NOT list_contains(taken, i)])::INT AS other_cells
FROM inventory
"""

HARMONIZED_INVENTORY = f"""
WITH {FILE_AND_SNAPSHOT_CTES}, renamed AS (
    SELECT file_path,
        list(coalesce(final_name, {_standard_name_sql("label")}) ORDER BY label_position) AS labels
    FROM header_cells h
    LEFT JOIN ({RENAME_CHAIN_RESOLUTION}) c ON c.dataset = h.dataset AND c.old_name = h.label
    WHERE is_current AND contains(lower(h.dataset), '_inv') GROUP BY file_path
)
SELECT dataset, record_number, {clean_id(cell("specimen_id"))} AS specimen_id,
    {cell("study_id")} AS study_id, {clean_id(cell("screening_id"))} AS screening_id,
    {cell("visit_code")} AS visit_code, {timestamp(cell("received_date"))}::DATE AS received_date,
    {cell("specimen_status")} AS specimen_status
FROM (SELECT * EXCLUDE (labels) FROM records) JOIN renamed USING (file_path)
"""

_ID_COLUMNS = "vendor_id study_id sample_id patient_id screening_id protocol_site visit_code".split()
_ID_CELLS = ", ".join(
    null_if_missing_sql(f"cells[{position}]") + f" AS {name}"
    for position, name in enumerate(_ID_COLUMNS, 1)
)

ASSAY_FILES_UNPIVOT = f"""
WITH {FILE_AND_SNAPSHOT_CTES}, tested AS (
    SELECT * FROM records WHERE is_current AND contains(lower(dataset), '_res')
), results AS (
    SELECT file_path, record_number, label_position, label AS assay,
        {null_if_missing_sql("cells[label_position]")} AS assay_result
    FROM tested JOIN header_cells USING (file_path)
    WHERE label_position > 7 AND assay_result IS NOT NULL
)
SELECT file_path, record_number, label_position, {_ID_CELLS}, assay, assay_result
FROM tested LEFT JOIN results USING (file_path, record_number)
"""

BIOPSY_EXTRACT = f"""
WITH {FILE_AND_SNAPSHOT_CTES}
SELECT {cell("study_id")} AS study_id, {cell("subject_name")} AS enrollment_id,
    {cell("event_oid")} AS visit_kit_type, {clean_id(cell("bx_ref"))} AS specimen_id,
    {cell("bx_path_id")} AS surgical_path_id, {cell("bx_tumor")} AS tumor_type,
    {cell("bx_site")} AS lesion_site, {cell("bx_location")} AS harvest_location,
    {cell("bx_prep")} AS preparation_type, {cell("bx_method")} AS collection_method,
    {timestamp(cell("bx_date"))} AS collect_datetime, 'Tissue' AS specimen_type
FROM records
WHERE is_current AND ends_with(dataset, '_BIOPSY')
    AND {cell("study_id")} IN (SELECT study_id FROM studies)
    AND list_has_all(labels, ['study_id', 'subject_name', 'event_oid', 'bx_ref', 'bx_path_id',
        'bx_tumor', 'bx_site', 'bx_location', 'bx_prep', 'bx_method', 'bx_date'])
"""

BIOPSY_RECEIPT_TRACKING = f"""
WITH {FILE_AND_SNAPSHOT_CTES}, forms AS (
    SELECT {clean_id(cell("bx_ref"))} AS specimen_id, count(*) AS n FROM records
    WHERE is_current AND ends_with(dataset, '_BIOPSY') GROUP BY ALL
), held AS (SELECT specimen_id, count(*) AS n FROM ({HARMONIZED_INVENTORY}) GROUP BY ALL)
SELECT specimen_id, coalesce(forms.n, 0) AS biopsy_records,
    coalesce(held.n, 0) AS inventory_records,
    CASE WHEN forms.n > 0 AND held.n > 0 THEN 'received' WHEN forms.n > 0 THEN 'not_received'
        ELSE 'not_recorded' END AS outcome
FROM forms FULL JOIN held USING (specimen_id) WHERE specimen_id IS NOT NULL
"""

SUPERSEDED_SNAPSHOT_LOSS = f"""
WITH {_FILES_CTE}, {_SNAPSHOT_CTES}, columns AS (
    SELECT *, row_number() OVER (PARTITION BY file_path, label ORDER BY label_position) AS nth
    FROM header_cells
), pairs AS (
    SELECT o.file_path,
        list(o.label_position ORDER BY o.label_position) FILTER (c.is_current) AS own,
        list(c.label_position ORDER BY o.label_position) FILTER (c.is_current) AS theirs,
        list(o.label_position) FILTER (c.is_current IS NULL) AS unpaired
    FROM columns o LEFT JOIN (FROM columns WHERE is_current) c USING (dataset, label, nth)
    GROUP BY ALL
), older AS (
    SELECT file_path, dataset, own, theirs,
        to_json([{null_if_missing_sql("cells[p]")} FOR p IN own])::VARCHAR AS content, count(*) AS copies,
        sum(list_count([{null_if_missing_sql("cells[p]")} FOR p IN unpaired])) AS dropped
    FROM records JOIN pairs USING (file_path) WHERE NOT is_current GROUP BY ALL
), covers AS (
    SELECT o.file_path, to_json([{null_if_missing_sql("cells[p]")} FOR p IN theirs])::VARCHAR AS content,
        count(*) AS covered
    FROM (SELECT DISTINCT file_path, dataset, theirs FROM older) o JOIN records USING (dataset)
    WHERE is_current GROUP BY ALL
)
SELECT s.file_path, s.dataset, c.file_path AS current_path,
    coalesce(sum(copies), 0)::BIGINT AS record_count,
    coalesce(len(p.own), 0)::INT AS shared_columns,
    sum(greatest(copies - coalesce(covered, 0), 0))::BIGINT AS lost_records,
    coalesce(sum(dropped), 0)::BIGINT AS dropped_cells,
    lost_records + dropped_cells = 0 AS is_covered
FROM snapshots s JOIN snapshots c ON c.dataset = s.dataset AND c.is_current AND NOT s.is_current
LEFT JOIN pairs p ON p.file_path = s.file_path
LEFT JOIN older o ON o.file_path = s.file_path
LEFT JOIN covers v ON v.file_path = s.file_path AND v.content = o.content
GROUP BY s.file_path, s.dataset, c.file_path, p.own
"""
