"""DuckDB SQL reference implementations of the slide jobs, used by tests to verify results."""

from trialweave.plans.sql_terms import (
    IMAGE_MOUNT,
    RUN_DATE,
    extension,
    file_name,
    is_image,
    timestamp,
)

# CTEs: scans (the library's scans) and last_scans (the highest-id scan per barcode).
SCAN_CTES = """scans AS (
    SELECT * FROM slides WHERE barcode IS NOT NULL AND starts_with(file_path, 'tox_scan_lib')
), last_scans AS (
    SELECT * FROM scans WHERE slide_id IN (SELECT max(slide_id) FROM scans GROUP BY barcode)
)"""

# CTEs: share (all files with their relative paths) and images (only the image files).
SHARE_CTES = f"""share AS (
    SELECT *, {is_image("file_path")} AS is_image,
        CASE WHEN starts_with(file_path, '{IMAGE_MOUNT}') THEN substr(file_path, {len(IMAGE_MOUNT) + 1}) END
            AS relative_path
    FROM slide_files
), images AS (SELECT * FROM share WHERE is_image)"""

_STUDY_LABEL = r"concat('[', regexp_extract(request_id, '(?s)^(.*?)-\(', 1), ']')"

LATEST_SLIDES = rf"""
WITH {SCAN_CTES}
SELECT *, {_STUDY_LABEL} AS study_label, {extension("file_path")} AS file_extension,
    'https://viewer.example/' || if(file_path LIKE '%/%/%/%',
        regexp_replace(file_path, '^[^/]*/[^/]*/([^/]*)/', '\1%2F'), '%2F' || file_path
    ) AS viewer_url,
    row_number() OVER (ORDER BY scan_date DESC NULLS FIRST, barcode) AS row_position
FROM last_scans
"""

RECENT_SCANS = f"""
WITH {SCAN_CTES}
SELECT barcode, slide_id, scan_date, file_path FROM last_scans WHERE scan_date >= {RUN_DATE} - 2
"""

SLIDE_RESCAN_HISTORY = f"""
WITH {SCAN_CTES}
SELECT slide_id, barcode, scan_date, row_number() OVER by_time AS scan_number,
    (epoch_us(scan_date) - epoch_us(lag(scan_date) OVER by_time)) // 1000000
        AS seconds_since_previous,
    lead(slide_id) OVER by_time IS NULL AS is_latest_by_time,
    slide_id = max(slide_id) OVER (PARTITION BY barcode) AS is_latest_by_id
FROM scans WINDOW by_time AS (PARTITION BY barcode ORDER BY scan_date NULLS FIRST, slide_id)
QUALIFY count(*) OVER (PARTITION BY barcode) > 1
"""

SLIDE_TISSUE_GAPS = f"""
WITH {SCAN_CTES}, known AS (
    SELECT request_id, animal, tissue_type_name FROM last_scans
    WHERE request_id IS NOT NULL AND animal IS NOT NULL AND tissue_type_name IS NOT NULL
)
SELECT request_id, animal, tissue_type_name, animals, animals_with_tissue
FROM (SELECT DISTINCT request_id, animal FROM known)
JOIN (SELECT request_id, count(DISTINCT animal) AS animals FROM known GROUP BY ALL)
    USING (request_id)
JOIN (SELECT request_id, tissue_type_name, count(DISTINCT animal) AS animals_with_tissue
    FROM known GROUP BY ALL) USING (request_id)
ANTI JOIN known USING (request_id, animal, tissue_type_name)
WHERE animals_with_tissue > animals / 2
"""

SLIDE_FILE_CATALOG = f"""
WITH {SHARE_CTES}
SELECT file_path, relative_path, {file_name("file_path")} AS file_name,
    {extension("file_path")} AS extension, string_split(file_name, '.')[1] AS stem, size_bytes,
    strftime(modified_at, '%Y-%m-%d %H:%M:%S') AS modified_text, is_image
FROM share
"""

SLIDE_FOLDER_SIZES = f"""
WITH {SHARE_CTES}, placed AS (
    SELECT *, unnest(list_distinct([''] || [
        left(relative_path, i - 1) FOR i IN range(1, length(relative_path) + 1)
        IF relative_path[i] = '/'])) AS folder
    FROM share WHERE relative_path IS NOT NULL
)
SELECT folder, if(folder = '', 0, len(string_split(folder, '/')))::INT AS folder_depth,
    count(*) AS files, count(*) FILTER (is_image) AS images, sum(size_bytes)::BIGINT AS total_bytes,
    max(modified_at) AS last_modified
FROM placed GROUP BY folder
"""

SLIDE_DUPLICATE_FILES = f"""
WITH {SHARE_CTES}
SELECT file_path, first(file_path) OVER (copies ORDER BY modified_at, file_path) AS original_path,
    size_bytes, count(*) OVER copies AS group_files
FROM images WHERE size_bytes > 0 AND octet_length(head_bytes) > 0
WINDOW copies AS (PARTITION BY size_bytes, head_bytes) QUALIFY file_path <> original_path
"""

SLIDE_FILE_AUDIT = f"""
WITH {SHARE_CTES}, booked AS (
    SELECT file_path AS relative_path, count(*) AS n, max(slide_id) AS last_slide_id
    FROM slides GROUP BY ALL
)
SELECT relative_path,
    CASE WHEN n > 0 AND size_bytes IS NULL THEN 'file_absent'
        WHEN n > 0 AND NOT is_image THEN 'not_an_image'
        WHEN n > 0 AND size_bytes = 0 THEN 'empty_file'
        WHEN n IS NULL AND is_image THEN 'unregistered' END AS finding,
    coalesce(n, 0) AS scans, last_slide_id, size_bytes
FROM booked FULL JOIN share USING (relative_path)
WHERE relative_path IS NOT NULL AND finding IS NOT NULL
"""

SLIDE_STORAGE_SUMMARY = f"""
WITH {SHARE_CTES}, owned AS (
    SELECT {_STUDY_LABEL} AS study_label, {extension("relative_path")} AS extension, size_bytes,
        EXISTS (FROM slides l WHERE l.barcode = s.barcode AND l.slide_id > s.slide_id) AS superseded
    FROM slides s JOIN images ON relative_path = s.file_path
    WHERE slide_id IN (SELECT max(slide_id) FROM slides GROUP BY file_path)
)
SELECT study_label, extension, count(*) AS files, sum(size_bytes)::BIGINT AS total_bytes,
    count(*) FILTER (superseded) AS superseded_files,
    sum(if(superseded, size_bytes, 0))::BIGINT AS superseded_bytes
FROM owned GROUP BY study_label, ROLLUP (extension)
"""


def _number(offset: str, width: int) -> str:
    """Build SQL that reads an unsigned integer at a byte offset of the hex-encoded ``head``."""
    hex_bytes = [
        f"substr(head, 2 * least({offset} + {byte}, size) + 1, 2)"
        for byte in range(width)
    ]
    hex_digits = f"if(head LIKE '4949%', {' || '.join(reversed(hex_bytes))}, {' || '.join(hex_bytes)})"
    return f"try_cast('0x' || {hex_digits} AS BIGINT)"


SLIDE_MAGNIFICATION = rf"""
WITH {SHARE_CTES}, heads AS (
    SELECT file_path, hex(head_bytes) AS head, octet_length(head_bytes) AS size FROM images
), directories AS MATERIALIZED (
    SELECT *, {_number("4", 4)} AS directory FROM heads
    WHERE left(head, 8) IN ('49492A00', '4D4D002A')
), whole AS MATERIALIZED (
    SELECT *, {_number("directory", 2)} AS entries FROM directories
    WHERE directory >= 8 AND directory + 6 + 12 * entries <= size
), described AS (
    SELECT file_path, size, {_number("entry + 4", 4)} AS bytes,
        if(bytes <= 4, entry + 8, {_number("entry + 8", 4)}) AS first_byte,
        unhex(head[2 * first_byte + 1 : 2 * (first_byte + bytes)])::VARCHAR AS description
    FROM (SELECT *, directory + 2 + 12 * unnest(range(entries)) AS entry FROM whole)
    WHERE {_number("entry", 2)} = 270
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY entry) = 1
), readable AS (
    SELECT file_path, [
        trim(substr(field, strpos(field, '=') + 1))
        FOR field IN string_split(regexp_replace(description, '(\\x00)+$', ''), '|')
        IF regexp_matches(field, '^ *AppMag *=')][1] AS objective
    FROM whole LEFT JOIN described USING (file_path, size)
    WHERE bytes IS NULL OR first_byte + bytes - 1 <= size
)
SELECT file_path, coalesce(objective || 'x', 'Null') AS max_magnification,
    CASE WHEN readable.file_path IS NULL THEN 'unreadable' WHEN objective IS NULL THEN 'absent'
        ELSE 'found' END AS outcome
FROM images LEFT JOIN readable USING (file_path)
"""

_IS_SERIAL = r"regexp_full_match(sheet.scan_date, '\d{1,5}(\.\d+)?')"

INVENTORY_SHEET_IMPORT = rf"""
SELECT * REPLACE (
    CASE WHEN {_IS_SERIAL}
        THEN TIMESTAMP '1899-12-30' + to_seconds(round(scan_date::DECIMAL(25, 20) * 86400)::BIGINT)
        ELSE {timestamp("scan_date")} END AS scan_date,
    CASE WHEN regexp_full_match(size_bytes, '\d{{1,18}}') THEN size_bytes::BIGINT END AS size_bytes
    ),
    CASE WHEN {_IS_SERIAL} THEN 'serial' WHEN {timestamp("sheet.scan_date")} IS NOT NULL THEN 'text'
        WHEN sheet.scan_date = '' THEN 'blank' ELSE 'unreadable' END AS date_form
FROM slide_inventory sheet
"""

INVENTORY_ROW_NUMBERS = f"""
SELECT sheet_row, barcode, scan_date,
    row_number() OVER (ORDER BY barcode, scan_date DESC NULLS LAST, sheet_row) - 1 AS row_index,
    row_number() OVER (PARTITION BY barcode ORDER BY scan_date DESC NULLS LAST, sheet_row)
        AS barcode_rank
FROM ({INVENTORY_SHEET_IMPORT})
"""

_NEW_SCAN_CTES = f"""{SHARE_CTES}, sheet AS ({INVENTORY_SHEET_IMPORT}), unseen AS (
    SELECT * FROM ({LATEST_SLIDES}) l ANTI JOIN sheet s
        ON s.barcode = l.barcode AND s.scan_date IS NOT DISTINCT FROM l.scan_date
)"""

UNSEEN_SCANS = f"""
WITH {_NEW_SCAN_CTES}
SELECT barcode, slide_id, scan_date, barcode IN (SELECT barcode FROM sheet) AS known_barcode,
    EXISTS (FROM images WHERE relative_path = unseen.file_path) AS has_image
FROM unseen
"""

SLIDE_INVENTORY_REFRESH = f"""
WITH {_NEW_SCAN_CTES}, candidates AS (
    SELECT * FROM sheet
    UNION ALL BY NAME
    SELECT unseen.*, size_bytes, max_magnification
    FROM unseen JOIN images ON relative_path = unseen.file_path
    JOIN ({SLIDE_MAGNIFICATION}) m ON m.file_path = images.file_path
)
SELECT file_path, barcode, slide_type, block_id, request_id, dose_group, animal, species, treatment,
    dosage, tissue_type_name, pathologist, scan_date, study_label, file_extension, viewer_url,
    size_bytes, max_magnification
FROM candidates QUALIFY row_number() OVER (
    PARTITION BY barcode ORDER BY scan_date DESC NULLS LAST, sheet_row NULLS LAST) = 1
"""

_AUDITED_TEXT_COLUMNS = (
    """file_path slide_type block_id request_id dose_group animal species treatment
    dosage tissue_type_name pathologist study_label file_extension viewer_url
    max_magnification""".split()
)
_TEXT_FINDINGS = " UNION ALL ".join(
    f"""SELECT cell.sheet_row, '{name}', cell.barcode, cell.{name}, source.{name} FROM pairs
    WHERE coalesce(cell.{name}, '') <> coalesce(source.{name}, '')"""
    for name in _AUDITED_TEXT_COLUMNS
)

SLIDE_INVENTORY_AUDIT = f"""
WITH {SHARE_CTES}, source AS MATERIALIZED (
    SELECT latest.*, size_bytes, max_magnification FROM ({LATEST_SLIDES}) latest
    LEFT JOIN images ON relative_path = latest.file_path
    LEFT JOIN ({SLIDE_MAGNIFICATION}) m ON m.file_path = images.file_path
), pairs AS MATERIALIZED (
    SELECT cell, typed, source FROM slide_inventory cell
    JOIN ({INVENTORY_SHEET_IMPORT}) typed ON typed.sheet_row = cell.sheet_row
    JOIN source ON source.barcode = cell.barcode
)
SELECT sheet_row, 'barcode' AS column_name, barcode, barcode AS stored_value,
    NULL::VARCHAR AS source_value
FROM slide_inventory ANTI JOIN source USING (barcode)
UNION ALL
SELECT cell.sheet_row, 'scan_date', cell.barcode, cell.scan_date,
    strftime(source.scan_date, '%Y-%m-%d %H:%M:%S')
FROM pairs WHERE typed.scan_date IS DISTINCT FROM date_trunc('second', source.scan_date)
UNION ALL
SELECT cell.sheet_row, 'size_bytes', cell.barcode, cell.size_bytes, source.size_bytes::VARCHAR
FROM pairs WHERE typed.size_bytes IS DISTINCT FROM source.size_bytes
UNION ALL {_TEXT_FINDINGS}
"""

SLIDE_INVENTORY_VERSIONS = f"""
WITH {SCAN_CTES}, offers AS (
    SELECT version_number, barcode, slide_id, scan_date, file_path FROM scans
    JOIN (VALUES (1, DATE '2022-01-01'), (2, DATE '2023-01-01'), (3, {RUN_DATE}), (4, {RUN_DATE}))
        runs(version_number, cutoff) ON scan_date < cutoff
    QUALIFY slide_id = max(slide_id) OVER (PARTITION BY version_number, barcode)
)
SELECT run.version_number, barcode, held.slide_id, held.scan_date, held.file_path,
    CASE WHEN held.version_number < run.version_number THEN 'kept'
        WHEN count(*) OVER so_far = 1 THEN 'added' ELSE 'replaced' END AS change_kind
FROM offers run JOIN offers held USING (barcode) WHERE held.version_number <= run.version_number
WINDOW so_far AS (PARTITION BY run.version_number, barcode)
QUALIFY row_number() OVER (so_far ORDER BY held.scan_date DESC, held.version_number) = 1
"""
