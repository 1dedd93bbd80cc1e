-- The newest clean line of each runner.
-- uses: entries_clean
SELECT * FROM entries_clean QUALIFY row_number() OVER (PARTITION BY race_id, horse_no ORDER BY entry_id DESC) = 1
