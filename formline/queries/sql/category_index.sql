-- uses: matrix_categories
SELECT
    feature, category, (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INT AS category_code,
    count(*) FILTER (split_name = 'train') AS train_rows, count(*) FILTER (split_name = 'test') AS test_rows
FROM matrix_categories
GROUP BY feature, category
