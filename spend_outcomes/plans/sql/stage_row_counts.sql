-- The rows or municipalities that survive each stage.
-- uses: build_training_table
SELECT 'candidates' AS stage, count(*) AS row_count FROM exam_candidates
UNION ALL SELECT 'cohort', count(*) FROM cohort
UNION ALL SELECT 'profile', count(*) FROM build_municipality_profile
UNION ALL SELECT 'spending', count(*) FROM budget_spending
UNION ALL SELECT 'long', count(*) FROM build_spending_long
UNION ALL SELECT 'long_usable', count(*) FROM usable_lines
UNION ALL SELECT 'ranking', count(DISTINCT entity_id) FROM build_ranking_table
UNION ALL SELECT 'training', count(DISTINCT entity_id) FROM build_training_table
