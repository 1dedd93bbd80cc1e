-- Stupid backoff over trigrams. Every count is that of the corpus less that of the scored document.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{M}\p{N}]+') AS words FROM documents
), trigrams AS (
    SELECT doc_id, place, lag(word, 2) OVER along AS w1, lag(word) OVER along AS w2, word AS w3
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), counted AS (
    SELECT doc_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS c0,
        count(w3) OVER (PARTITION BY w3) - count(w3) OVER (PARTITION BY w3, doc_id) AS c1,
        count(w2) OVER (PARTITION BY w2, w3) - count(w2) OVER (PARTITION BY w2, w3, doc_id) AS c2,
        count(w1) OVER (PARTITION BY w1, w2, w3) - count(w1) OVER (PARTITION BY w1, w2, w3, doc_id) AS c3
    FROM trigrams
), scored AS (
    SELECT doc_id, (c1 > 0)::INT + (c2 > 0)::INT + (c3 > 0)::INT AS known,
        (least(place, 3) - known) * ln(0.4) + ln(
            CASE known WHEN 3 THEN c3 / lag(c2) OVER along WHEN 2 THEN c2 / lag(c1) OVER along
                WHEN 1 THEN c1 / c0 ELSE 1 / (c0 + 1) END
        ) AS word_score
    FROM counted WINDOW along AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(known) AS n_words, coalesce(sum(word_score), 0) AS log_score, exp(-avg(word_score)) AS perplexity,
    count(*) FILTER (known = 0) AS n_unknown, count(*) FILTER (known = 1) AS n_unigram,
    count(*) FILTER (known = 2) AS n_bigram, count(*) FILTER (known = 3) AS n_trigram
FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id
