SELECT
    model_name, race_id,
    (row_number() OVER (PARTITION BY model_name, race_id ORDER BY score DESC, horse_no NULLS LAST, prediction_id))::INT
        AS pick_rank,
    prediction_id, horse_no, score
FROM predictions
WHERE race_id IS NOT NULL AND score BETWEEN 0 AND 1 AND NOT isnan(score)
QUALIFY pick_rank <= 3
