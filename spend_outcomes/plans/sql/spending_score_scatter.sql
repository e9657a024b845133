-- Each scored municipality's education spending and its value on the trend line.
-- uses: build_ranking_table
SELECT entity_id, entity_name, state, per_capita, score_overall,
    CASE WHEN max(per_capita) OVER () - min(per_capita) OVER () >= 1e-9
        THEN regr_intercept(score_overall, per_capita) OVER ()
            + regr_slope(score_overall, per_capita) OVER () * per_capita
    END AS trend_score
FROM build_ranking_table
WHERE category = 'Educação' AND score_overall IS NOT NULL
