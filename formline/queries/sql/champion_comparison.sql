-- uses: race_metrics_per_race
SELECT
    a.model_name, b.model_name AS champion, count(*) AS races,
    avg(a.precision_at_3) AS model_precision, avg(b.precision_at_3) AS champion_precision,
    count(*) FILTER (a.hits > b.hits) AS model_better, count(*) FILTER (a.hits < b.hits) AS champion_better,
    stddev_samp(a.hits - b.hits) / 3 / sqrt(count(*)) AS std_error
FROM race_metrics_per_race AS a
JOIN race_metrics_per_race AS b ON a.race_id = b.race_id AND a.model_name != b.model_name
WHERE b.model_name = (SELECT model_name FROM race_metrics_per_race GROUP BY ALL ORDER BY count(*) DESC, model_name LIMIT 1)
GROUP BY a.model_name, champion
