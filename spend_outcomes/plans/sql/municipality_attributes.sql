-- Every combination of lookup rows of the registered municipalities with a cohort.
-- uses: cohort_medians
SELECT entity_id, score_science, score_humanities, score_language,
    score_math, score_essay, score_overall,
    entity_code, entity_name, state_id, population, size_band, state
FROM cohort_medians
JOIN municipalities USING (entity_id)
LEFT JOIN population_counts USING (entity_id)
LEFT JOIN federal_states USING (state_id)
