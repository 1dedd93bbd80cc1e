-- The last price of each horse number in each distinct snapshot.
SELECT snapshot_id, price.horse_no AS horse_no, price.win_odds AS win_odds
FROM (SELECT snapshot_id, unnest(prices) AS price, generate_subscripts(prices, 1) AS place FROM odds_snapshots)
WHERE price.horse_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY snapshot_id, price.horse_no ORDER BY place DESC) = 1
