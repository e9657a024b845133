-- Each cell's latest revision.
SELECT entity_id, category, revision_id, revised_at, withdrawn,
    CASE WHEN NOT withdrawn AND isfinite(amount) THEN amount END AS amount,
    count(DISTINCT revision_id) OVER (PARTITION BY entity_id, category) AS revision_count
FROM spending_revisions
WHERE entity_id IS NOT NULL AND category IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY entity_id, category ORDER BY revised_at DESC, revision_id DESC
) = 1
