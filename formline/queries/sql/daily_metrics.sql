WITH logged AS (
    SELECT
        *, make_timestamp(epoch_us(scored_at))::DATE AS score_day,
        score BETWEEN 0 AND 1 AND NOT isnan(score) AND outcome IN (0, 1) AS usable
    FROM predictions
)
SELECT
    model_name, score_day, count(*) AS row_count, count(*) FILTER (usable) AS usable_rows,
    avg(score) FILTER (usable) AS mean_score, avg(outcome) FILTER (usable) AS observed_rate,
    coalesce(avg(outcome) FILTER (usable AND score > 0.5), 0) AS "precision",
    coalesce(avg((score > 0.5)::INT) FILTER (usable AND outcome = 1), 0) AS recall,
    coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1_score
FROM logged
GROUP BY model_name, score_day
