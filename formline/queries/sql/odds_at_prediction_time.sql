-- uses: snapshot_prices
WITH matched AS (
    SELECT prediction_id, horse_no, snapshot_id
    FROM predictions
    LEFT JOIN odds_snapshots ON predictions.race_id = odds_snapshots.race_id AND collected_at <= scored_at
    QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY collected_at DESC, snapshot_id DESC) = 1
)
SELECT
    prediction_id, snapshot_id, win_odds,
    ln(CASE WHEN isfinite(win_odds) AND win_odds > 0 THEN win_odds END) AS log_odds
FROM matched
LEFT JOIN snapshot_prices USING (snapshot_id, horse_no)
