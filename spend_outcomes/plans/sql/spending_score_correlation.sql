-- Pearson's r of each category and the overall score in a segment.
-- uses: spending_score_moments
SELECT state, size_band, category, pair_count,
    CASE WHEN spending_varies AND score_varies THEN pearson END AS r
FROM spending_score_moments
