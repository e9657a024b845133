-- The least-squares line of the overall score on each category in a segment.
-- uses: spending_score_moments
SELECT state, size_band, category, pair_count,
    CASE WHEN spending_varies THEN line_slope END AS slope,
    CASE WHEN spending_varies THEN line_intercept END AS intercept,
    CASE WHEN spending_varies AND score_varies THEN pearson * pearson END AS r2
FROM spending_score_moments
