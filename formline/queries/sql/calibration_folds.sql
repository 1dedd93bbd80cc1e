-- uses: entries_clean
SELECT
    entry_id, (finish <= 3)::INT AS label,
    (ntile(3) OVER (PARTITION BY finish <= 3 ORDER BY horse NULLS LAST, race_date, race_id, entry_id))::INT AS fold
FROM entries_clean
WHERE year(race_date) < 2022
