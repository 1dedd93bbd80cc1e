-- uses: entry_reasons
SELECT file_year, reason, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY file_year) AS year_share
FROM entry_reasons
GROUP BY file_year, reason
