-- uses: usable_predictions
SELECT
    model_name,
    count(*) FILTER (score > 0.5 AND outcome = 1) AS tp,
    count(*) FILTER (score > 0.5 AND outcome = 0) AS fp,
    count(*) FILTER (score <= 0.5 AND outcome = 1) AS fn,
    count(*) FILTER (score <= 0.5 AND outcome = 0) AS tn,
    (tp + tn) / count(*) AS accuracy,
    tp / greatest(tp + fp, 1) AS "precision",
    tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score
FROM usable_predictions
GROUP BY model_name
