-- The scored municipalities by the non-blank categories.
-- uses: build_ranking_table, reported_cells
WITH named AS (
    SELECT * FROM reported_cells WHERE regexp_matches(category, '[^\t-\r\x85\p{Z}]')
)
SELECT entity_id, category || '_per_capita' AS feature, per_capita, score_overall
FROM build_ranking_table
WHERE score_overall IS NOT NULL
    AND category IN (SELECT category FROM named)
    AND entity_id IN (SELECT entity_id FROM named)
