-- uses: matrix_categories
WITH years AS (
    SELECT year(race_date)::INT AS race_year, avg(label) AS year_rate FROM build_model_matrix GROUP BY race_year
)
SELECT
    feature, category, race_year, count(*) AS row_count, avg(label) AS top3_rate,
    avg(label) / nullif(year_rate, 0) AS lift
FROM matrix_categories
JOIN years ON race_year = year(race_date)
GROUP BY feature, category, race_year, year_rate
