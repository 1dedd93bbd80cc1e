-- uses: current_entries
SELECT
    prediction_id, model_name, entry_id, horse, race_date, finish, odds,
    CASE outcome WHEN 1 THEN finish <= 3 WHEN 0 THEN finish > 3 END AS outcome_agrees
FROM predictions
LEFT JOIN current_entries USING (race_id, horse_no)
