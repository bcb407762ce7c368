"""DuckDB reference query for the line-frequency rules, run against the ``documents`` view."""

LINE_FREQUENCY_RULES = r"""
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, start,
        word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS spelled
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY start)
    QUALIFY spelled IS NOT NULL
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, spelled) > 1),
        range(3) AS steps(step)
    GROUP BY doc_id
), lines AS (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS size, regexp_replace(
        regexp_replace(lower(line), '[\x20\x09-\x0D\p{Z}\p{P}]+', '', 'g'), '[0-9]+', '0', 'g'
    ) AS bare
    FROM (SELECT doc_id, source, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE size > 0
), by_lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines,
        count(*) FILTER (frequent) AS removed_lines, sum(size) FILTER (frequent) AS removed_words
    FROM (
        SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY bare, source) > 4
            OR count(DISTINCT doc_id) OVER (PARTITION BY bare) > 20 AS frequent
        FROM lines
    ) GROUP BY doc_id
), counted AS (
    SELECT doc_id, len(words) AS n_words,
        len(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        coalesce(COLUMNS('n_dup_lines|n_repeat_words|removed_.*'), 0)::BIGINT
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN by_lines USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND 2 * removed_words <= n_words AS kept, removed_lines, removed_words
FROM counted
"""
