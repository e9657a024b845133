-- The source rows that have each defect.
SELECT 'exam_candidates' AS table_name, 'null_key' AS defect, count(*) AS row_count
FROM exam_candidates
WHERE entity_id IS NULL
UNION ALL SELECT 'exam_candidates', 'null_age', count(*) FROM exam_candidates
WHERE age IS NULL
UNION ALL SELECT 'exam_candidates', 'missing_score', count(*) FROM exam_candidates
WHERE isfinite(score_overall) IS NOT TRUE
UNION ALL SELECT 'budget_spending', 'null_key', count(*) FROM budget_spending
WHERE entity_id IS NULL
UNION ALL SELECT 'budget_spending', 'blank_category', count(*) FROM budget_spending
WHERE regexp_matches(category, '[^\t-\r\x85\p{Z}]') IS NOT TRUE
UNION ALL SELECT 'budget_spending', 'missing_amount', count(*) FROM budget_spending
WHERE isfinite(amount) IS NOT TRUE
UNION ALL SELECT 'municipalities', 'unknown_state', count(*) FROM municipalities
WHERE (state_id IN (SELECT state_id FROM federal_states)) IS NOT TRUE
UNION ALL SELECT 'population_counts', 'unusable_population', count(*) FROM population_counts
WHERE coalesce(population, 0) = 0
UNION ALL SELECT 'municipalities', 'null_key', count(*) FROM municipalities
WHERE entity_id IS NULL
UNION ALL SELECT 'municipalities', 'repeated_key', count(*) FROM municipalities
WHERE entity_id IN (SELECT entity_id FROM municipalities GROUP BY entity_id HAVING count(*) > 1)
UNION ALL SELECT 'population_counts', 'null_key', count(*) FROM population_counts
WHERE entity_id IS NULL
UNION ALL SELECT 'population_counts', 'repeated_key', count(*) FROM population_counts
WHERE entity_id IN (SELECT entity_id FROM population_counts GROUP BY entity_id HAVING count(*) > 1)
UNION ALL SELECT 'federal_states', 'null_key', count(*) FROM federal_states
WHERE state_id IS NULL
UNION ALL SELECT 'federal_states', 'repeated_key', count(*) FROM federal_states
WHERE state_id IN (SELECT state_id FROM federal_states GROUP BY state_id HAVING count(*) > 1)
