-- The metrics of each model's first one, three and five picks in every race that has so many rows.
-- uses: usable_predictions
WITH placed AS (
    SELECT
        model_name, race_id, outcome,
        row_number() OVER (race ORDER BY score DESC, horse_no NULLS LAST, prediction_id) AS place,
        row_number() OVER (race ORDER BY outcome DESC) AS best_place
    FROM usable_predictions
    WHERE race_id IS NOT NULL
    WINDOW race AS (PARTITION BY model_name, race_id)
)
SELECT
    model_name, race_id, k, count(*) AS row_count, sum(outcome)::BIGINT AS positives,
    (sum(outcome) FILTER (place <= k))::INT AS hits,
    hits / k AS "precision", hits / greatest(positives, 1) AS recall, (hits > 0)::INT AS hit,
    sum(outcome / log2(place + 1)) FILTER (place <= k)
        / greatest(sum(outcome / log2(best_place + 1)) FILTER (best_place <= k), 1) AS ndcg
FROM (SELECT *, unnest([1, 3, 5]) AS k FROM placed)
GROUP BY model_name, race_id, k
HAVING count(*) >= k
