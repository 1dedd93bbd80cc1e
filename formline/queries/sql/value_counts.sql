SELECT
    column_name, cell_value, count(*) AS row_count,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, cell_value NULLS LAST) AS value_rank
FROM race_entries
UNPIVOT INCLUDE NULLS (cell_value FOR column_name IN (finish, going, surface, race_class, sex, meeting, jockey, horse))
GROUP BY column_name, cell_value
