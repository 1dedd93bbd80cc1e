-- uses: load_run_history
WITH runs AS (
    SELECT
        run_id, experiment, run_time,
        max(item_value) FILTER (section_name = 'metrics' AND item_name = 'f1_score') AS f1
    FROM load_run_history
    GROUP BY run_id, experiment, run_time
    HAVING bool_or(section_name = 'feature_importance')
), followed AS (
    SELECT run_id, experiment, lag(run_id) OVER in_time AS previous_run_id, f1 - lag(f1) OVER in_time AS f1_change
    FROM runs
    WINDOW in_time AS (PARTITION BY experiment ORDER BY run_time, run_id)
), sides AS (
    SELECT *, unnest([run_id, previous_run_id]) AS side_id, unnest(['added', 'removed']) AS change_kind
    FROM followed
    WHERE previous_run_id IS NOT NULL
)
SELECT sides.run_id, item_name AS feature, sides.experiment, previous_run_id, min(change_kind) AS change_kind, f1_change
FROM sides
JOIN load_run_history AS items ON items.run_id = side_id AND section_name = 'feature_importance'
GROUP BY ALL
HAVING count(*) = 1
