-- uses: usable_predictions current_entries
SELECT
    model_name, (row_number() OVER (PARTITION BY model_name ORDER BY score DESC, prediction_id))::INT AS list_rank,
    prediction_id, race_id, horse_no, coalesce(horse, '(不明)') AS horse, score, outcome
FROM usable_predictions
LEFT JOIN current_entries USING (race_id, horse_no)
QUALIFY list_rank <= 10
