-- uses: entries_clean
SELECT
    horse, race_date, count(*) AS row_count, count(DISTINCT race_id) AS race_count,
    count(*) FILTER (going IN ('重', '不良')) AS bad_track_rows, bad_track_rows >= 2 AS breaks_lookup
FROM entries_clean
WHERE horse IS NOT NULL
GROUP BY horse, race_date
HAVING count(*) >= 2
