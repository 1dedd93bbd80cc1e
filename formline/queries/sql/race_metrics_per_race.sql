-- uses: judged_picks
SELECT
    model_name, race_id, row_count, positives, hits, "precision" AS precision_at_3, recall AS recall_at_3, hit,
    ndcg AS ndcg_at_3
FROM judged_picks
WHERE k = 3
