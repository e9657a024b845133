-- The cells that are reported more than once.
SELECT entity_id, category, count(*) AS line_count, count(DISTINCT amount) AS distinct_amounts,
    avg(amount) AS mean_amount, sum(amount) AS total_amount
FROM budget_spending
WHERE entity_id IS NOT NULL AND category IS NOT NULL AND isfinite(amount)
GROUP BY ALL
HAVING count(*) > 1
