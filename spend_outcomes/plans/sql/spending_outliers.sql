-- The long rows beyond the nationwide fences of their category.
-- uses: usable_lines
WITH boxes AS (
    SELECT category, quantile_cont(per_capita, 0.25) AS q1, quantile_cont(per_capita, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM usable_lines
    GROUP BY category
)
SELECT entity_id, entity_name, state, category, per_capita,
    if(per_capita < low_fence, 'low', 'high') AS side,
    if(per_capita < low_fence, low_fence, high_fence) AS fence
FROM usable_lines JOIN boxes USING (category)
WHERE per_capita NOT BETWEEN low_fence - 1e-9 AND high_fence + 1e-9
