-- uses: usable_predictions
WITH ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY model_name ORDER BY score)
            + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS mid_rank,
        avg(outcome) OVER (PARTITION BY model_name ORDER BY score DESC) AS precision_here
    FROM usable_predictions
)
SELECT
    model_name, count(*) AS row_count,
    (sum(mid_rank * outcome) - sum(outcome) * (sum(outcome) + 1) / 2)
        / nullif(sum(outcome) * sum(1 - outcome), 0) AS roc_auc,
    avg(precision_here) FILTER (outcome = 1) AS average_precision,
    avg(-ln(greatest(CASE WHEN outcome = 1 THEN score ELSE 1 - score END, 1e-15))) AS log_loss
FROM ranked
GROUP BY model_name
