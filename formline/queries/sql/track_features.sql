-- uses: entry_history
SELECT
    entry_id, is_bad_track, bad_tracks_count, (bad_tracks_count >= 2)::INT AS has_bad_track_exp,
    coalesce(mean_finish, avg(mean_finish) OVER ()) AS all_tracks_avg_rank,
    coalesce(CASE WHEN is_bad_track = 1 THEN mean_bad_finish END, all_tracks_avg_rank) AS bad_tracks_avg_rank,
    coalesce(CASE WHEN is_bad_track = 1 THEN mean_bad_finish - mean_finish END, 0) AS diff_rank_bad_vs_overall
FROM entry_history
