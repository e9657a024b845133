-- The spending lines, with only their finite amounts.
SELECT entity_id, category, CASE WHEN isfinite(amount) THEN amount END AS amount
FROM budget_spending
