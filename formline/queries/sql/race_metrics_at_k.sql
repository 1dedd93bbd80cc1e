-- uses: judged_picks
SELECT
    model_name, k, count(*) AS races, avg("precision") AS precision_at_k, avg(recall) AS recall_at_k,
    avg(hit) AS hit_rate_at_k, avg(ndcg) AS ndcg_at_k
FROM judged_picks
GROUP BY model_name, k
