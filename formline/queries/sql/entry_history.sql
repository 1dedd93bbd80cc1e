-- Every clean entry with what its horse did before. A row without a horse forms a career of its own.
-- uses: entries_clean
SELECT
    *,
    coalesce(going IN ('重', '不良'), false)::INT AS is_bad_track,
    lag(finish) OVER earlier AS last_finish_order,
    lag(final_3f) OVER earlier AS last_final_3f,
    lag(race_class) OVER earlier AS last_class,
    lag(race_date) OVER earlier AS last_race_date,
    avg(finish) OVER earlier AS mean_finish,
    avg(finish) FILTER (going IN ('重', '不良')) OVER earlier AS mean_bad_finish,
    count(*) FILTER (going IN ('重', '不良')) OVER earlier AS bad_tracks_count,
    min(final_3f) OVER earlier AS best_final_3f,
    count(*) OVER (PARTITION BY race_id) AS field_size
FROM entries_clean
WINDOW earlier AS (
    PARTITION BY horse, CASE WHEN horse IS NULL THEN entry_id END
    ORDER BY race_date, race_id, entry_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
