-- The correlations among all features and the overall score.
-- uses: build_training_table
WITH variables AS (
    SELECT category || '_per_capita' AS variable
    FROM reported_cells
    WHERE regexp_matches(category, '[^\t-\r\x85\p{Z}]')
    UNION
    SELECT 'score_overall'
), observations AS (
    SELECT entity_id, feature AS variable, per_capita AS value FROM build_training_table
    UNION
    SELECT entity_id, 'score_overall', score_overall FROM build_training_table
    UNION
    SELECT '', variable, NULL FROM variables WHERE NOT EXISTS (FROM build_training_table)
)
SELECT a.variable AS variable_a, b.variable AS variable_b,
    count(a.value) AS pair_count,
    CASE WHEN max(a.value) - min(a.value) >= 1e-9 AND max(b.value) - min(b.value) >= 1e-9
        THEN corr(a.value, b.value)
    END AS r
FROM observations AS a JOIN observations AS b USING (entity_id)
GROUP BY a.variable, b.variable
