-- uses: entries_clean
WITH cards AS (
    SELECT *, count(*) OVER (PARTITION BY race_id) AS field_size
    FROM race_cards
    WHERE race_id IS NOT NULL AND race_date IS NOT NULL AND surface IS DISTINCT FROM '障'
), after_each_day AS (
    SELECT
        horse, race_date, finish, race_class,
        avg(finish) OVER so_far AS mean_finish,
        avg(finish) FILTER (going IN ('重', '不良')) OVER so_far AS mean_bad_finish,
        count(*) FILTER (going IN ('重', '不良')) OVER so_far AS bad_starts,
        min(final_3f) OVER so_far AS best_final_3f
    FROM entries_clean
    WHERE horse IS NOT NULL
    WINDOW so_far AS (PARTITION BY horse ORDER BY race_date, race_id, entry_id)
    QUALIFY row_number() OVER (PARTITION BY horse, race_date ORDER BY race_id DESC, entry_id DESC) = 1
)
SELECT
    card_id, race_id, horse_no,
    CASE WHEN isfinite(carried_weight) THEN carried_weight END AS carried_weight,
    CASE
        WHEN known.race_date IS NULL THEN 'nan'
        WHEN cards.race_date - known.race_date <= 7 THEN '連闘'
        WHEN cards.race_date - known.race_date <= 14 THEN '中1週'
        WHEN cards.race_date - known.race_date <= 34 THEN '中2-4週'
        WHEN cards.race_date - known.race_date <= 90 THEN '1-3ヶ月'
        WHEN cards.race_date - known.race_date <= 181 THEN '3-6ヶ月'
        WHEN cards.race_date - known.race_date <= 364 THEN '6ヶ月-1年'
        ELSE '1年以上'
    END AS interval_category,
    coalesce(CASE WHEN going IN ('重', '不良') THEN mean_bad_finish - mean_finish END, 0) AS diff_rank_bad_vs_overall,
    CASE WHEN bad_starts >= 2 THEN '1' ELSE '0' END AS has_bad_track_exp,
    coalesce(going, 'nan') AS going,
    best_final_3f,
    coalesce(jockey, 'nan') AS jockey,
    coalesce(cards.race_class, 'nan') AS race_class,
    coalesce(meeting, 'nan') AS meeting,
    coalesce(surface, 'nan') AS surface,
    coalesce(distance::VARCHAR, 'nan') AS distance,
    coalesce(sex, 'nan') AS sex,
    CASE WHEN age <= 2 THEN '2以下' WHEN age >= 7 THEN '7以上' ELSE coalesce(age::VARCHAR, 'nan') END AS age_category,
    finish AS last_finish_order,
    (finish IS NOT NULL)::INT AS has_prev_race_data,
    coalesce(known.race_class, 'nan') AS last_class,
    field_size
FROM cards
ASOF LEFT JOIN after_each_day AS known ON cards.horse = known.horse AND cards.race_date > known.race_date
