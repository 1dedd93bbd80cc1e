-- Every raw entry with its parsed values and the reason why cleaning keeps or drops it.
WITH spelled AS (
    SELECT ['', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'nan', 'NULL', 'null', 'None'] AS nulls, * FROM race_entries
), parsed AS (
    SELECT
        entry_id, file_year, race_id, horse_no,
        CASE WHEN horse NOT IN nulls THEN horse END AS horse,
        try_strptime(regexp_extract(race_date, '[0-9]{4}年[0-9]{1,2}月[0-9]{1,2}日'), '%Y年%m月%d日')::DATE
            AS race_date,
        CASE WHEN regexp_full_match(finish, '[0-9０-９]{1,9}')
            THEN translate(finish, '０１２３４５６７８９', '0123456789')::INT END AS finish,
        CASE WHEN regexp_full_match(odds, ' *[0-9]+(\.[0-9]+)? *') THEN trim(odds)::DOUBLE END AS odds,
        CASE WHEN regexp_full_match(final_3f, ' *[0-9]+(\.[0-9]+)? *') THEN trim(final_3f)::DOUBLE END AS final_3f,
        CASE WHEN going NOT IN nulls THEN going END AS going,
        CASE WHEN surface NOT IN nulls THEN surface END AS surface,
        CASE WHEN jockey NOT IN nulls THEN jockey END AS jockey,
        CASE WHEN race_class NOT IN nulls THEN race_class END AS race_class,
        CASE WHEN meeting NOT IN nulls THEN meeting END AS meeting,
        CASE WHEN sex NOT IN nulls THEN sex END AS sex,
        age, distance,
        CASE WHEN isfinite(carried_weight) THEN carried_weight END AS carried_weight,
        CASE WHEN spelled.odds NOT IN nulls THEN spelled.odds END AS odds_text
    FROM spelled
)
SELECT * EXCLUDE (odds_text),
    CASE
        WHEN file_year NOT BETWEEN 2018 AND 2022 THEN 'other_year'
        WHEN surface = '障' THEN 'jump'
        WHEN odds_text = '---' THEN 'no_odds'
        WHEN finish IS NULL THEN 'no_finish'
        WHEN odds_text IS NOT NULL AND odds IS NULL THEN 'bad_odds'
        WHEN race_date IS NULL OR year(race_date) < 1900 THEN 'bad_date'
        WHEN race_id IS NULL THEN 'no_race'
        ELSE 'kept'
    END AS reason
FROM parsed
