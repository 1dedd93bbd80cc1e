-- uses: build_model_matrix
SELECT
    feature, coalesce(split_name, 'all') AS split_name, count(*) AS row_count, count(value) AS filled_count,
    100 * count(value) / count(*) AS coverage_pct, min(value) AS min_value, avg(value) AS mean_value,
    max(value) AS max_value
FROM build_model_matrix
UNPIVOT INCLUDE NULLS (value FOR feature IN (
    carried_weight, diff_rank_bad_vs_overall, best_final_3f, last_finish_order, has_prev_race_data, field_size
))
GROUP BY feature, ROLLUP (split_name)
