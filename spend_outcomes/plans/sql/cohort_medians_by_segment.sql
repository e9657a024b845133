-- The medians of a segment's candidates themselves.
-- uses: cohort, profile_by_segment
SELECT state, size_band, count(*) AS cohort_rows, count(DISTINCT entity_id) AS municipality_count,
    median(cohort.score_science) AS score_science,
    median(cohort.score_humanities) AS score_humanities,
    median(cohort.score_language) AS score_language,
    median(cohort.score_math) AS score_math,
    median(cohort.score_essay) AS score_essay,
    median(cohort.score_overall) AS score_overall
FROM cohort JOIN profile_by_segment USING (entity_id)
GROUP BY state, size_band
