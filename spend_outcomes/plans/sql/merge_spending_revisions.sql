-- The spending table once every cell's latest revision is applied.
-- uses: spending_lines, latest_revisions
SELECT entity_id, category, amount, NULL::BIGINT AS revision_id
FROM spending_lines ANTI JOIN latest_revisions USING (entity_id, category)
UNION ALL
SELECT entity_id, category, amount, revision_id FROM latest_revisions WHERE NOT withdrawn
