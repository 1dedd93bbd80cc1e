-- uses: entry_features
SELECT
    entry_id, race_id, split_name, label, carried_weight, interval_category, diff_rank_bad_vs_overall,
    has_bad_track_exp, going, best_final_3f, jockey, race_class, meeting, surface, distance, last_finish_order,
    has_prev_race_data, last_class, field_size
FROM entry_features
WHERE split_name <> 'later'
