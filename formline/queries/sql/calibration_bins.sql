-- uses: usable_predictions
SELECT
    model_name,
    len(list_filter(
        '[0.1, 0.2, 0.30000000000000004, 0.4, 0.5, 0.6000000000000001, 0.7000000000000001, 0.8, 0.9]'::DOUBLE[],
        lambda edge: edge < score
    ))::INT AS bin_no,
    count(*) AS row_count, avg(score) AS mean_score, avg(outcome) AS observed_rate
FROM usable_predictions
GROUP BY model_name, bin_no
