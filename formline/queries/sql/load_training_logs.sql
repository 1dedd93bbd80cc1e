WITH lines AS (
    SELECT run_id, file_name, line_no, line_text, string_split(line_text, chr(9)) AS fields FROM training_logs
), quality AS (
    SELECT
        run_id, try_cast(fields[1] AS INT) AS iteration, try_cast(fields[2] AS DOUBLE) AS f1,
        try_cast(fields[3] AS DOUBLE) AS log_loss
    FROM lines
    WHERE file_name = 'learn_error.tsv' AND isfinite(f1) AND isfinite(log_loss)
        AND regexp_full_match(line_text, '[0-9]{1,9}(\t[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?){2}')
    QUALIFY row_number() OVER (PARTITION BY run_id, iteration ORDER BY line_no DESC) = 1
), times AS (
    SELECT
        run_id, try_cast(fields[1] AS INT) AS iteration, try_cast(fields[2] AS BIGINT) AS passed_ms,
        try_cast(fields[3] AS BIGINT) AS remaining_ms
    FROM lines
    WHERE file_name = 'time_left.tsv' AND regexp_full_match(line_text, '[0-9]{1,9}(\t[0-9]{1,18}){2}')
    QUALIFY row_number() OVER (PARTITION BY run_id, iteration ORDER BY line_no DESC) = 1
)
SELECT logged.*, logged.passed_ms - CASE WHEN logged.iteration = 0 THEN 0 ELSE earlier.passed_ms END AS step_ms
FROM (SELECT * FROM quality FULL JOIN times USING (run_id, iteration)) AS logged
LEFT JOIN times AS earlier ON earlier.run_id = logged.run_id AND earlier.iteration = logged.iteration - 1
