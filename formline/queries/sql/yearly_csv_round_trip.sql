-- Holds for text that Shift-JIS can carry.
SELECT
    entry_id, file_year, race_id, horse_no,
    list_filter(
        [COLUMNS('^(horse|race_date|finish|odds|final_3f|going|surface|jockey|race_class|meeting|sex)$')],
        lambda cell: cell NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'nan', 'NULL', 'null', 'None')
    )[1],
    age, distance,
    CASE WHEN NOT isnan(carried_weight) THEN carried_weight END AS carried_weight
FROM race_entries
WHERE file_year BETWEEN 2018 AND 2022 AND surface IS DISTINCT FROM '障'
