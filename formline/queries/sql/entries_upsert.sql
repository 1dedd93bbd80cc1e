-- uses: entries_clean
SELECT race_id, horse_no, * EXCLUDE (race_id, horse_no), count(*) OVER (PARTITION BY race_id, horse_no) AS line_count
FROM entries_clean
WHERE horse_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY race_id, horse_no ORDER BY file_year DESC, entry_id DESC) = 1
