-- uses: usable_predictions
SELECT DISTINCT
    model_name, score AS threshold,
    (sum(outcome) OVER from_top)::BIGINT AS tp,
    (sum(1 - outcome) OVER from_top)::BIGINT AS fp,
    tp / (tp + fp) AS "precision",
    tp / greatest(sum(outcome) OVER model, 1) AS recall,
    fp / greatest(sum(1 - outcome) OVER model, 1) AS false_positive_rate
FROM usable_predictions
WINDOW model AS (PARTITION BY model_name), from_top AS (PARTITION BY model_name ORDER BY score DESC)
