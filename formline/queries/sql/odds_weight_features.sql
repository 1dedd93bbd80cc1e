-- uses: entries_clean
SELECT
    entry_id, ln(nullif(odds, 0)) AS log_odds, ln(1 + odds) AS sample_weight, (carried_weight - 48) * 2 AS weight_scaled
FROM entries_clean
