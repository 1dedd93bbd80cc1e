-- uses: entry_features
SELECT
    entry_id, race_id, horse_no, race_date, split_name, label, carried_weight,
    coalesce(interval_category, 'nan') AS interval_category,
    diff_rank_bad_vs_overall,
    has_bad_track_exp::VARCHAR AS has_bad_track_exp,
    coalesce(going, 'nan') AS going,
    best_final_3f,
    coalesce(jockey, 'nan') AS jockey,
    coalesce(race_class, 'nan') AS race_class,
    coalesce(meeting, 'nan') AS meeting,
    coalesce(surface, 'nan') AS surface,
    coalesce(distance::VARCHAR, 'nan') AS distance,
    coalesce(sex, 'nan') AS sex,
    CASE WHEN age <= 2 THEN '2以下' WHEN age >= 7 THEN '7以上' ELSE coalesce(age::VARCHAR, 'nan') END AS age_category,
    last_finish_order, has_prev_race_data,
    coalesce(last_class, 'nan') AS last_class,
    field_size
FROM entry_features
