-- uses: load_training_logs
WITH judged AS (
    SELECT
        run_id, iteration, passed_ms, max(f1) OVER so_far AS best_f1,
        coalesce(f1 > max(f1) OVER (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS is_record,
        max(iteration) OVER (PARTITION BY run_id) AS last_iteration
    FROM load_training_logs
    WHERE f1 IS NOT NULL
    WINDOW so_far AS (PARTITION BY run_id ORDER BY iteration)
), led AS (
    SELECT *, max(iteration) FILTER (is_record) OVER (PARTITION BY run_id ORDER BY iteration) AS best_iteration
    FROM judged
)
SELECT
    run_id, iteration AS stop_iteration, iteration - best_iteration >= 30 AS stopped_early, best_iteration, best_f1,
    last_iteration, passed_ms
FROM led
WHERE stopped_early OR iteration = last_iteration
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY iteration) = 1
