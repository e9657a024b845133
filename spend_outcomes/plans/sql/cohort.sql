-- The candidates aged 15 to 19 of a named municipality, with only their finite scores.
SELECT entity_id, recorded_at,
    CASE WHEN isfinite(score_science) THEN score_science END AS score_science,
    CASE WHEN isfinite(score_humanities) THEN score_humanities END AS score_humanities,
    CASE WHEN isfinite(score_language) THEN score_language END AS score_language,
    CASE WHEN isfinite(score_math) THEN score_math END AS score_math,
    CASE WHEN isfinite(score_essay) THEN score_essay END AS score_essay,
    CASE WHEN isfinite(score_overall) THEN score_overall END AS score_overall
FROM exam_candidates
WHERE age BETWEEN 15 AND 19 AND entity_id IS NOT NULL
