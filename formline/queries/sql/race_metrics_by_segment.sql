-- uses: race_metrics_per_race entries_clean
WITH races AS (
    SELECT race_id, surface, going, race_class, distance::VARCHAR AS distance
    FROM entries_clean
    QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY entry_id) = 1
)
SELECT
    model_name, segment_name, coalesce(cell, 'nan') AS segment_value, count(*) AS races,
    avg(precision_at_3) AS precision_at_3, avg(recall_at_3) AS recall_at_3, avg(hit) AS hit_rate_at_3,
    avg(ndcg_at_3) AS ndcg_at_3
FROM (SELECT * FROM race_metrics_per_race LEFT JOIN races USING (race_id))
UNPIVOT INCLUDE NULLS (cell FOR segment_name IN (surface, going, race_class, distance))
GROUP BY model_name, segment_name, segment_value
