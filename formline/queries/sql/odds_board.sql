-- uses: snapshot_prices
WITH newest AS (
    SELECT *, count(*) OVER (PARTITION BY race_id) AS snapshot_count
    FROM (SELECT DISTINCT race_id, snapshot_id, collected_at FROM odds_snapshots)
    QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY collected_at DESC, snapshot_id DESC) = 1
)
SELECT race_id, horse_no, win_odds, snapshot_id, collected_at, snapshot_count
FROM newest
JOIN snapshot_prices USING (snapshot_id)
