-- uses: best_threshold race_metrics_per_race
SELECT *
FROM best_threshold
LEFT JOIN (
    SELECT
        model_name, avg(precision_at_3) AS precision_at_3, avg(recall_at_3) AS recall_at_3, avg(hit) AS hit_rate_at_3,
        avg(ndcg_at_3) AS ndcg_at_3
    FROM race_metrics_per_race
    GROUP BY model_name
) USING (model_name)
