-- uses: odds_board
SELECT race_id, horse_no, win_odds, snapshot_id FROM odds_board
