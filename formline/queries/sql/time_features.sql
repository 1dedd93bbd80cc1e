-- uses: entry_history
SELECT
    entry_id, last_finish_order, last_final_3f, last_class, last_race_date,
    (last_finish_order IS NOT NULL)::INT AS has_prev_race_data,
    (last_finish_order IS NULL)::INT AS is_debut,
    (last_final_3f IS NOT NULL)::INT AS has_last_final_3f,
    (race_date - last_race_date)::INT AS days_since_last_race,
    CASE
        WHEN days_since_last_race <= 7 THEN '連闘'
        WHEN days_since_last_race <= 14 THEN '中1週'
        WHEN days_since_last_race <= 34 THEN '中2-4週'
        WHEN days_since_last_race <= 90 THEN '1-3ヶ月'
        WHEN days_since_last_race <= 181 THEN '3-6ヶ月'
        WHEN days_since_last_race <= 364 THEN '6ヶ月-1年'
        WHEN days_since_last_race >= 365 THEN '1年以上'
    END AS interval_category,
    field_size
FROM entry_history
