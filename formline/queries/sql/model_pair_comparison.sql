-- uses: race_metrics_per_race
SELECT
    a.model_name AS model_a, b.model_name AS model_b, count(*) AS races,
    avg(a.precision_at_3) AS precision_a, avg(b.precision_at_3) AS precision_b,
    count(*) FILTER (a.hits > b.hits) AS a_better, count(*) FILTER (a.hits < b.hits) AS b_better,
    stddev_samp(a.hits - b.hits) / 3 / sqrt(count(*)) AS std_error
FROM race_metrics_per_race AS a
JOIN race_metrics_per_race AS b ON a.race_id = b.race_id AND a.model_name < b.model_name
GROUP BY model_a, model_b
