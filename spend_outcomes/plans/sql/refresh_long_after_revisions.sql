-- Each revised cell's long rows before and after the revisions.
-- uses: build_spending_long, merge_spending_revisions
WITH lines AS (
    SELECT entity_id, category, per_capita, false AS is_after FROM build_spending_long
    UNION ALL
    SELECT entity_id, category, amount / nullif(population, 0), true
    FROM merge_spending_revisions JOIN municipality_attributes USING (entity_id)
)
SELECT entity_id, category, revision_id,
    count(*) FILTER (NOT is_after) AS rows_before,
    count(*) FILTER (is_after) AS rows_after,
    avg(per_capita) FILTER (NOT is_after) AS per_capita_before,
    avg(per_capita) FILTER (is_after) AS per_capita_after
FROM lines JOIN latest_revisions USING (entity_id, category)
GROUP BY ALL
