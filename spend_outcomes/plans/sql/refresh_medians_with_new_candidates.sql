-- The cohort medians, and what the results from 28 February 2024 on did to them.
-- uses: cohort
WITH dated AS (
    SELECT *, recorded_at < TIMESTAMPTZ '2024-02-28 00:00:00+00' AS is_old FROM cohort
)
SELECT entity_id,
    CASE WHEN NOT bool_or(is_old) THEN 'inserted' WHEN bool_and(is_old) THEN 'untouched'
        ELSE 'updated' END AS action,
    count(*) FILTER (is_old) AS old_rows,
    count(*) FILTER (NOT is_old) AS new_rows,
    median(score_overall) FILTER (is_old) AS previous_score_overall,
    median(score_science) AS score_science,
    median(score_humanities) AS score_humanities,
    median(score_language) AS score_language,
    median(score_math) AS score_math,
    median(score_essay) AS score_essay,
    median(score_overall) AS score_overall
FROM dated
GROUP BY entity_id
