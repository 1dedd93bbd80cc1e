WITH documents AS (
    SELECT run_id, experiment, CASE WHEN json_valid(json_text) THEN json_text::JSON END AS document FROM evaluation_runs
), sections AS (
    SELECT
        run_id, experiment, document, unnest(['metrics', 'feature_importance']) AS section_name,
        try_strptime(document ->> 'timestamp', '%Y%m%d_%H%M%S') AT TIME ZONE 'UTC' AS run_time
    FROM documents
    WHERE regexp_full_match(document ->> 'timestamp', '[0-9]{8}_[0-9]{6}')
), members AS (
    SELECT run_id, section_name, member.key AS item_name, experiment, run_time, member.type, member.value
    FROM sections, json_each(document -> section_name) AS member
    WHERE run_time IS NOT NULL AND json_type(document -> section_name) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY run_id, section_name, member.key ORDER BY member.id DESC) = 1
)
SELECT run_id, section_name, item_name, experiment, run_time, value::DOUBLE AS item_value
FROM members
WHERE type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
