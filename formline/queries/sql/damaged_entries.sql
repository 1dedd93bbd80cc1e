-- uses: entry_reasons
SELECT
    raw.file_year, reason,
    CASE reason WHEN 'bad_odds' THEN raw.odds WHEN 'bad_date' THEN raw.race_date END AS cell_value,
    count(*) AS row_count, min(entry_id) AS first_entry_id
FROM entry_reasons
JOIN race_entries AS raw USING (entry_id)
WHERE reason IN ('bad_odds', 'bad_date', 'no_race')
GROUP BY ALL
