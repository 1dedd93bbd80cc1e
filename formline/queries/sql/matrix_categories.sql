-- One row per matrix row and categorical feature.
-- uses: build_model_matrix
SELECT entry_id, race_id, race_date, split_name, label, feature, category
FROM build_model_matrix
UNPIVOT (category FOR feature IN (
    interval_category, going, jockey, has_bad_track_exp, race_class, meeting, surface, distance, sex, age_category,
    last_class
))
