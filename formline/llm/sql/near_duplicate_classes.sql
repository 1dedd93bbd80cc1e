-- Components of all pairs of texts whose five-word shingles have a weighted Jaccard similarity of 0.8 or more.
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\s\x0B\x{85}\p{Z}]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(padded) AS word, generate_subscripts(padded, 1) AS place
    FROM (SELECT doc_id, list_resize(words, greatest(len(words), 5), '') AS padded FROM texts)
), runs AS (
    SELECT doc_id, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along
        || ' ' || lead(word, 3) OVER along || ' ' || lead(word, 4) OVER along AS shingle
    FROM words WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), shingles AS (
    SELECT doc_id, shingle, 1 + ln(count(*)) AS weight, sum(weight) OVER (PARTITION BY doc_id) AS total
    FROM runs WHERE shingle IS NOT NULL GROUP BY doc_id, shingle
), links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS other_id FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id
    HAVING 1.8 * sum(least(one.weight, other.weight)) >= 0.8 * max(one.total + other.total) - 1e-9
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON reached.other_id = links.doc_id
)
SELECT doc_id, min(other_id) AS class_id, doc_id = class_id AS kept FROM reached GROUP BY doc_id
