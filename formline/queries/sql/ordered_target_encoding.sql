-- uses: matrix_categories
WITH races AS (
    SELECT
        feature, category, race_date, race_id,
        count(*) FILTER (split_name = 'train') AS train_rows,
        count(*) FILTER (split_name = 'train' AND label = 1) AS positives
    FROM matrix_categories
    GROUP BY ALL
), rates AS (
    SELECT *, (coalesce(sum(positives) OVER earlier, 0) + 0.5) / (coalesce(sum(train_rows) OVER earlier, 0) + 1) AS rate
    FROM races
    WINDOW earlier AS (
        PARTITION BY feature, category ORDER BY race_date, race_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    entry_id,
    max(rate) FILTER (feature = 'interval_category') AS interval_category_rate,
    max(rate) FILTER (feature = 'going') AS going_rate,
    max(rate) FILTER (feature = 'jockey') AS jockey_rate,
    max(rate) FILTER (feature = 'has_bad_track_exp') AS has_bad_track_exp_rate,
    max(rate) FILTER (feature = 'race_class') AS race_class_rate,
    max(rate) FILTER (feature = 'meeting') AS meeting_rate,
    max(rate) FILTER (feature = 'surface') AS surface_rate,
    max(rate) FILTER (feature = 'distance') AS distance_rate,
    max(rate) FILTER (feature = 'sex') AS sex_rate,
    max(rate) FILTER (feature = 'age_category') AS age_category_rate,
    max(rate) FILTER (feature = 'last_class') AS last_class_rate
FROM matrix_categories
JOIN rates USING (feature, category, race_date, race_id)
GROUP BY entry_id
