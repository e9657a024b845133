-- Every reporting municipality by every category, unreported spending being zero.
-- uses: ranked_municipalities, reported_cells
WITH grid AS (
    SELECT *, unnest((SELECT list(DISTINCT category) FROM reported_cells)) AS category
    FROM ranked_municipalities
)
SELECT entity_id, category, coalesce(per_capita, 0) AS per_capita, entity_name, state, size_band,
    score_science, score_humanities, score_language, score_math, score_essay, score_overall
FROM grid LEFT JOIN reported_cells USING (entity_id, category)
