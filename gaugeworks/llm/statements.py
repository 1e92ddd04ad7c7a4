"""DuckDB reference queries for the parts of the corpus reports that can be expressed in SQL."""

EXACT_DUPLICATE_GROUPS = r"""
SELECT doc_id, first(doc_id) OVER best_first AS keep_id, count(*) OVER equal AS group_size,
    doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
WINDOW equal AS (PARTITION BY content), best_first AS (equal ORDER BY chars DESC, doc_id)
"""

LICENSE_PHRASES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), ahead AS (
    SELECT doc_id, n - 1 AS place,
        string_agg(word || ' ', '') OVER (
            PARTITION BY doc_id ORDER BY n ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS n FROM split)
), places AS (
    SELECT doc_id, place, label
    FROM ahead
    JOIN (
        VALUES ('under the mit license ', 'mit'), ('apache license version 2 ', 'apache-2'),
            ('cc by nc ', 'cc-by-nc')
    ) AS phrases(phrase, label) ON starts_with(words, phrase)
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id)
GROUP BY 1, 2
"""

QUALITY_MEASURES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
), windows AS (
    SELECT doc_id, n, list(word) OVER (
        PARTITION BY doc_id ORDER BY n ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS n FROM split)
), twice AS (
    FROM windows WHERE len(words) = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS covered
    FROM (SELECT doc_id, unnest(range(n, n + 8)) AS covered FROM twice)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""

SECRET_COUNTS = r"""
SELECT doc_id,
    len([found FOR found IN regexp_extract_all(body,
        '(?i)(password|passwd|secret|token|api_?key)["'']?\x20*[:=]\x20*["'']?([A-Za-z0-9+/_.=-]+)',
        2) IF length(found) >= 6]) AS n_assign,
    len([found FOR found IN regexp_extract_all(body, 'AKIA[A-Z0-9]+') IF length(found) >= 20])
        AS n_access,
    len([found FOR found IN regexp_extract_all(body, '[0-9a-f]+') IF length(found) >= 24]) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
"""
