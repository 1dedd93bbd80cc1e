-- uses: entries_clean
SELECT
    year(race_date)::INT AS race_year,
    CASE WHEN race_year < 2022 THEN 'train' WHEN race_year = 2022 THEN 'test' ELSE 'later' END AS split_name,
    count(*) AS row_count, count(DISTINCT race_id) AS race_count, count(DISTINCT horse) AS horse_count,
    avg((finish <= 3)::INT) AS top3_rate, avg((finish = 1)::INT) AS win_rate
FROM entries_clean
GROUP BY race_year
