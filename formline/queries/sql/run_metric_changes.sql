-- uses: load_run_history
SELECT
    run_id, item_name AS metric, experiment, run_time, item_value AS metric_value,
    lag(run_id) OVER in_time AS previous_run_id, item_value - lag(item_value) OVER in_time AS value_change,
    max(item_value) OVER in_time AS highest_so_far
FROM load_run_history
WHERE section_name = 'metrics'
WINDOW in_time AS (PARTITION BY experiment, item_name ORDER BY run_time, run_id)
