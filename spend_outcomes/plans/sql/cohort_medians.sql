-- Each municipality's cohort size and median scores.
-- uses: cohort
SELECT entity_id, count(*) AS cohort_rows,
    median(score_science) AS score_science,
    median(score_humanities) AS score_humanities,
    median(score_language) AS score_language,
    median(score_math) AS score_math,
    median(score_essay) AS score_essay,
    median(score_overall) AS score_overall
FROM cohort
GROUP BY entity_id
