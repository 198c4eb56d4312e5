"""DuckDB reference queries used to test the exactly specified columns of the corpus jobs."""

from string import ascii_lowercase, ascii_uppercase

_TEXT = "coalesce(text, '')"
_WORDS = rf"regexp_extract_all({_TEXT}, '[^\x20\x09-\x0D]+')"


def _lower(text: str) -> str:
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


LICENSE_NAME_PLACES = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_lower(_TEXT)}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
places AS (
    SELECT doc_id, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER onward = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER onward = 'public'
            AND lead(word, 2) OVER onward = 'license' THEN 'gpl' END AS label
    FROM words WINDOW onward AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (doc_id)
GROUP BY doc_id
"""

SOURCE_SIZES = f"""
SELECT doc_id, len({_WORDS}) AS size, sum(size) OVER (PARTITION BY source)::BIGINT AS source_size
FROM documents
"""

QUALITY_COUNTS = rf"""
WITH texts AS (
    SELECT doc_id, {_WORDS} AS words, len(regexp_extract_all({_TEXT}, '[#*$%&|<>]')) AS n_symbols,
        list_filter(string_split({_TEXT}, chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
triples AS (
    SELECT doc_id, place,
        word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS triple
    FROM words WINDOW onward AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (FROM triples QUALIFY count(triple) OVER (PARTITION BY doc_id, triple) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS place FROM repeated) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

ARCHIVED_PAYLOADS = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest,
        min(page_id) OVER (PARTITION BY html) AS first_page
    FROM pages)
SELECT page_id, payload_bytes, payload_digest,
    if(payload_bytes >= 100 AND page_id > first_page, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', first_page, NULL) AS refers_to
FROM payloads
"""

URL_RULE_MATCHES = f"""
WITH parts AS (
    SELECT page_id, {_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
rules(domain, prefix) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/'))
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM parts LEFT JOIN rules
    ON (host = domain OR ends_with(host, '.' || domain)) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5
"""

_STRIPPED_LINE = r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"

REPEATED_LINES = f"""
WITH texts AS (SELECT doc_id, string_split({_TEXT}, chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS place FROM texts),
keyed AS (SELECT *, {_lower(_STRIPPED_LINE)} AS key FROM lines),
common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5),
judged AS (
    SELECT *, coalesce(doc_id < keeper, false) AS goes FROM keyed LEFT JOIN common USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
