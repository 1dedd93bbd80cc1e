-- uses: usable_predictions
WITH calls AS (
    SELECT model_name, outcome, step_no::INT AS step_no, (score >= step_no / 20)::INT AS predicted
    FROM (SELECT *, unnest(range(1, 20)) AS step_no FROM usable_predictions)
), cuts AS (
    SELECT
        model_name, step_no, step_no / 20 AS threshold, sum(predicted)::BIGINT AS predicted_rows,
        avg((predicted = outcome)::INT) AS accuracy,
        sum(predicted * outcome) / greatest(sum(predicted), 1) AS "precision",
        sum(predicted * outcome) / greatest(sum(outcome), 1) AS recall,
        2 * sum(predicted * outcome) / greatest(sum(predicted + outcome), 1) AS f1_score
    FROM calls
    GROUP BY model_name, step_no
)
SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY f1_score DESC, step_no) = 1 AS is_best FROM cuts
