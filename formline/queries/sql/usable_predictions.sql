-- The predictions with a probability and a settled outcome.
SELECT * FROM predictions WHERE score BETWEEN 0 AND 1 AND NOT isnan(score) AND outcome IN (0, 1)
