-- How each category and the overall score vary together in a segment.
-- uses: ranking_by_segment
SELECT state, size_band, category, count(score_overall) AS pair_count,
    max(per_capita) FILTER (score_overall IS NOT NULL)
        - min(per_capita) FILTER (score_overall IS NOT NULL) >= 1e-9 AS spending_varies,
    max(score_overall) - min(score_overall) >= 1e-9 AS score_varies,
    corr(score_overall, per_capita) AS pearson,
    regr_slope(score_overall, per_capita) AS line_slope,
    regr_intercept(score_overall, per_capita) AS line_intercept
FROM ranking_by_segment
GROUP BY state, size_band, category
