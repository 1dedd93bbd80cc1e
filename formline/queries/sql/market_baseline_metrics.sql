-- uses: entries_clean
WITH placed AS (
    SELECT
        race_id, race_date, (finish <= 3)::INT AS outcome,
        row_number() OVER (race ORDER BY nullif(odds, 0) NULLS LAST, horse_no NULLS LAST, entry_id) AS place,
        row_number() OVER (race ORDER BY finish) AS best_place
    FROM entries_clean
    WINDOW race AS (PARTITION BY race_id)
), races AS (
    SELECT
        year(min(race_date))::INT AS race_year, sum(outcome) AS positives, sum(outcome) FILTER (place <= 3) AS hits,
        sum(outcome / log2(place + 1)) FILTER (place <= 3) AS gain,
        sum(outcome / log2(best_place + 1)) FILTER (best_place <= 3) AS best_gain
    FROM placed
    GROUP BY race_id
    HAVING count(*) >= 3
)
SELECT
    race_year, count(*) AS races, avg(hits / 3) AS precision_at_3, avg(hits / greatest(positives, 1)) AS recall_at_3,
    avg((hits > 0)::INT) AS hit_rate_at_3, avg(gain / greatest(best_gain, 1)) AS ndcg_at_3
FROM races
GROUP BY race_year
