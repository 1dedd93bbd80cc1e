-- Every clean entry with its split, label and all features in their natural types.
-- uses: time_features track_features performance_features
SELECT
    *,
    CASE WHEN year(race_date) < 2022 THEN 'train' WHEN year(race_date) = 2022 THEN 'test' ELSE 'later' END
        AS split_name,
    (finish <= 3)::INT AS label
FROM entries_clean
JOIN time_features USING (entry_id)
JOIN track_features USING (entry_id)
JOIN performance_features USING (entry_id)
