-- The measures of every text, its boilerplate lines, and whether it stays.
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, place, word, lead(word) OVER along AS second, lead(word, 2) OVER along AS third
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), repeated_windows AS (
    SELECT doc_id, place FROM windows WHERE third IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, word, second, third) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS repeated
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered FROM repeated_windows) GROUP BY doc_id
), lines AS (
    SELECT *, trim(regexp_replace(regexp_replace(lower(line), '[0-9]+', '0', 'g'), '[\x20\x09-\x0D]+', ' ', 'g')) AS normal
    FROM (SELECT doc_id, source, md5(body) AS content, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE normal != ''
), judged_lines AS (
    SELECT *, count(DISTINCT content) OVER (PARTITION BY source, normal)
        > greatest(5, least(0.01 * count(DISTINCT content) OVER (PARTITION BY source), 1000)) AS is_removed
    FROM lines
), line_totals AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS doubled, count(*) FILTER (is_removed) AS removed,
        sum(len(string_split(normal, ' '))) FILTER (is_removed) AS lost
    FROM judged_lines GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(doubled, 0) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND (lost IS NULL OR n_words - lost >= greatest(20, 0.25 * n_words)) AS kept,
    coalesce(removed, 0) AS n_removed_lines, coalesce(lost, 0)::BIGINT AS n_removed_words
FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN line_totals USING (doc_id)
