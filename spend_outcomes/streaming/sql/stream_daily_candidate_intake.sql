-- The results recorded on each UTC day.
WITH flagged AS (
    SELECT *, age BETWEEN 15 AND 19 AND entity_id IS NOT NULL AS in_cohort FROM exam_candidates
)
SELECT make_timestamp(epoch_us(recorded_at))::DATE AS recorded_day,
    count(*) AS candidate_rows,
    count(*) FILTER (in_cohort) AS cohort_rows,
    count(*) FILTER (in_cohort AND isfinite(score_overall)) AS scored_rows,
    avg(score_overall) FILTER (in_cohort AND isfinite(score_overall)) AS mean_score_overall
FROM flagged
GROUP BY ALL
