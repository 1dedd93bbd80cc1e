-- uses: usable_predictions
WITH chosen AS (
    SELECT * FROM (
        SELECT
            model_name, count(*) OVER model AS fit_rows, score AS best_threshold,
            2 * sum(outcome) OVER from_top / (count(*) OVER from_top + sum(outcome) OVER model) AS fit_f1_score
        FROM usable_predictions
        WHERE scored_at < TIMESTAMPTZ '2022-07-01 00:00:00+00'
        WINDOW model AS (PARTITION BY model_name), from_top AS (PARTITION BY model_name ORDER BY score DESC)
    )
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY fit_f1_score DESC, best_threshold) = 1
), calls AS (
    SELECT chosen.*, outcome, (score >= best_threshold)::INT AS predicted
    FROM usable_predictions
    JOIN chosen USING (model_name)
    WHERE scored_at >= TIMESTAMPTZ '2022-07-01 00:00:00+00'
)
SELECT
    model_name, fit_rows, best_threshold, fit_f1_score, count(*) AS test_rows,
    avg((predicted = outcome)::INT) AS accuracy,
    sum(predicted * outcome) / greatest(sum(predicted), 1) AS "precision",
    sum(predicted * outcome) / greatest(sum(outcome), 1) AS recall,
    2 * sum(predicted * outcome) / greatest(sum(predicted + outcome), 1) AS f1_score
FROM calls
GROUP BY ALL
