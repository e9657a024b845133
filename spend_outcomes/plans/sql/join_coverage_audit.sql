-- Where each code occurs, and why it does or does not reach the training table.
-- uses: cohort_medians, spending_lines
WITH codes AS (
    SELECT entity_id FROM exam_candidates
    UNION SELECT entity_id FROM budget_spending
    UNION SELECT entity_id FROM municipalities
    UNION SELECT entity_id FROM population_counts
), registered AS (
    SELECT entity_id, count(*) AS register_rows FROM municipalities GROUP BY ALL
), counted AS (
    SELECT entity_id, count(*) AS population_rows, bool_or(population <> 0) AS inhabited
    FROM population_counts
    GROUP BY ALL
), spent AS (
    SELECT entity_id, count(*) AS spending_rows,
        bool_or(amount IS NOT NULL AND regexp_matches(category, '[^\t-\r\x85\p{Z}]')) AS spends
    FROM spending_lines
    GROUP BY ALL
)
SELECT entity_id,
    coalesce(cohort_medians.cohort_rows, 0) AS cohort_rows,
    coalesce(registered.register_rows, 0) AS register_rows,
    coalesce(counted.population_rows, 0) AS population_rows,
    coalesce(spent.spending_rows, 0) AS spending_rows,
    CASE
        WHEN cohort_medians.cohort_rows IS NULL THEN 'no_cohort'
        WHEN registered.register_rows IS NULL THEN 'not_registered'
        WHEN spends IS NOT TRUE THEN 'no_spending'
        WHEN inhabited IS NOT TRUE THEN 'no_population'
        WHEN score_overall IS NULL THEN 'no_target'
        ELSE 'trained'
    END AS outcome
FROM codes
LEFT JOIN cohort_medians USING (entity_id)
LEFT JOIN registered USING (entity_id)
LEFT JOIN counted USING (entity_id)
LEFT JOIN spent USING (entity_id)
WHERE entity_id IS NOT NULL
