-- uses: entries_clean
SELECT
    race_id, min(race_date) AS race_date, count(*) AS field_size, count(DISTINCT horse_no) AS runner_count,
    count(*) FILTER (finish <= 3) AS top3_count
FROM entries_clean
GROUP BY race_id
