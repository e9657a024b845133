-- The correlations among the overall score and the default categories in a segment.
-- uses: usable_by_segment, default_category_lines
WITH cells AS (
    SELECT state, size_band, entity_id, score_overall, category, avg(per_capita) AS per_capita
    FROM usable_by_segment
    WHERE category IN (SELECT category FROM default_category_lines)
    GROUP BY ALL
), members AS (
    SELECT DISTINCT state, size_band, entity_id, score_overall FROM cells
), observations AS (
    SELECT state, size_band, entity_id, category AS variable,
        CASE WHEN members.score_overall IS NOT NULL THEN coalesce(per_capita, 0) END AS value
    FROM members
    JOIN (SELECT DISTINCT state, size_band, category FROM cells) USING (state, size_band)
    LEFT JOIN cells USING (state, size_band, entity_id, category)
    UNION ALL
    SELECT state, size_band, entity_id, 'score_overall', score_overall FROM members
)
SELECT state, size_band, a.variable AS variable_a, b.variable AS variable_b,
    count(a.value) AS pair_count,
    CASE WHEN max(a.value) - min(a.value) >= 1e-9 AND max(b.value) - min(b.value) >= 1e-9
        THEN corr(a.value, b.value)
    END AS r
FROM observations AS a JOIN observations AS b USING (state, size_band, entity_id)
GROUP BY state, size_band, a.variable, b.variable
