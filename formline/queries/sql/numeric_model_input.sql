-- uses: build_model_matrix
SELECT
    entry_id, split_name, label,
    coalesce(carried_weight, min(carried_weight) FILTER (split_name = 'train') OVER () - 1, -1)
        ::DOUBLE AS carried_weight,
    coalesce(diff_rank_bad_vs_overall, min(diff_rank_bad_vs_overall) FILTER (split_name = 'train') OVER () - 1, -1)
        ::DOUBLE AS diff_rank_bad_vs_overall,
    coalesce(best_final_3f, min(best_final_3f) FILTER (split_name = 'train') OVER () - 1, -1)
        ::DOUBLE AS best_final_3f,
    coalesce(last_finish_order, min(last_finish_order) FILTER (split_name = 'train') OVER () - 1, -1)
        ::DOUBLE AS last_finish_order,
    coalesce(has_prev_race_data, min(has_prev_race_data) FILTER (split_name = 'train') OVER () - 1, -1)
        ::DOUBLE AS has_prev_race_data,
    coalesce(field_size, min(field_size) FILTER (split_name = 'train') OVER () - 1, -1)
        ::DOUBLE AS field_size,
    (dense_rank() OVER (ORDER BY interval_category) - 1)::INT AS interval_category,
    (dense_rank() OVER (ORDER BY going) - 1)::INT AS going,
    (dense_rank() OVER (ORDER BY jockey) - 1)::INT AS jockey,
    (dense_rank() OVER (ORDER BY has_bad_track_exp) - 1)::INT AS has_bad_track_exp,
    (dense_rank() OVER (ORDER BY race_class) - 1)::INT AS race_class,
    (dense_rank() OVER (ORDER BY meeting) - 1)::INT AS meeting,
    (dense_rank() OVER (ORDER BY surface) - 1)::INT AS surface,
    (dense_rank() OVER (ORDER BY distance) - 1)::INT AS distance,
    (dense_rank() OVER (ORDER BY sex) - 1)::INT AS sex,
    (dense_rank() OVER (ORDER BY age_category) - 1)::INT AS age_category,
    (dense_rank() OVER (ORDER BY last_class) - 1)::INT AS last_class
FROM build_model_matrix
