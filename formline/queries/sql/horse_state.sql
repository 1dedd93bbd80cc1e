-- uses: entries_clean
SELECT
    horse, count(*) OVER career AS start_count, race_date AS last_race_date, finish AS last_finish_order,
    race_class AS last_class, final_3f AS last_final_3f, avg(finish) OVER career AS all_tracks_avg_rank,
    count(*) FILTER (going IN ('重', '不良')) OVER career AS bad_tracks_count,
    avg(finish) FILTER (going IN ('重', '不良')) OVER career AS bad_tracks_avg_rank,
    min(final_3f) OVER career AS best_final_3f
FROM entries_clean
WHERE horse IS NOT NULL
WINDOW career AS (PARTITION BY horse)
QUALIFY row_number() OVER (PARTITION BY horse ORDER BY race_date DESC, race_id DESC, entry_id DESC) = 1
