-- uses: entry_history
SELECT
    entry_id,
    coalesce(mean_finish, avg(mean_finish) FILTER (year(race_date) < 2022) OVER ()) AS all_tracks_avg_rank,
    coalesce(mean_bad_finish, all_tracks_avg_rank) AS bad_tracks_avg_rank,
    coalesce(mean_bad_finish - mean_finish, 0) AS diff_rank_bad_vs_overall
FROM entry_history
