-- uses: top_picks_per_race entry_reasons
WITH lines AS (
    SELECT * FROM entry_reasons QUALIFY entry_id = max(entry_id) OVER (PARTITION BY race_id, horse_no)
), months AS (
    SELECT
        pick.model_name, date_trunc('month', scored_at AT TIME ZONE 'UTC')::DATE AS bet_month, count(*) AS picks,
        count(*) FILTER (odds > 0) AS bets, count(*) FILTER (odds > 0 AND finish = 1) AS wins,
        coalesce(sum(odds) FILTER (finish = 1), 0) AS payout
    FROM top_picks_per_race AS pick
    JOIN predictions USING (prediction_id)
    LEFT JOIN lines ON lines.race_id = pick.race_id AND lines.horse_no = pick.horse_no
    WHERE pick_rank = 1
    GROUP BY ALL
)
SELECT
    *, payout / nullif(bets, 0) AS return_rate,
    sum(payout) OVER so_far / nullif(sum(bets) OVER so_far, 0) AS running_return_rate
FROM months WINDOW so_far AS (PARTITION BY model_name ORDER BY bet_month)
