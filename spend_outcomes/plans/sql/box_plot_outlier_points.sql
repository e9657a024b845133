-- The values beyond the fences of every score and spending box plot.
-- uses: long_by_segment, usable_by_segment
WITH points AS (
    SELECT state, size_band, 'score' AS kind, variable, entity_id, value
    FROM long_by_segment
    UNPIVOT (value FOR variable IN (
        score_science, score_humanities, score_language, score_math, score_essay, score_overall
    ))
    UNION ALL
    SELECT state, size_band, 'spending', category, entity_id, per_capita FROM usable_by_segment
), boxes AS (
    SELECT state, size_band, kind, variable,
        quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
    FROM points
    GROUP BY ALL
)
SELECT state, size_band, kind, variable, entity_id, value,
    CASE WHEN value < q1 THEN 'low' ELSE 'high' END AS side, count(*) AS point_count
FROM points JOIN boxes USING (state, size_band, kind, variable)
WHERE value NOT BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9
GROUP BY ALL
