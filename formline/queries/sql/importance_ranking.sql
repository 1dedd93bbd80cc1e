-- uses: load_run_history
SELECT
    run_id, item_name AS feature, item_value AS importance,
    (row_number() OVER (PARTITION BY run_id ORDER BY item_value DESC, item_name))::INT AS feature_rank,
    item_value / nullif(sum(item_value) OVER (PARTITION BY run_id), 0) AS importance_share
FROM load_run_history
WHERE section_name = 'feature_importance'
