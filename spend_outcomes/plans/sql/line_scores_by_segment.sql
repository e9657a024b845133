-- The six scores of every long row of every segment.
-- uses: long_by_segment
SELECT state, size_band, score_name, score
FROM long_by_segment
UNPIVOT INCLUDE NULLS (score FOR score_name IN (
    score_science, score_humanities, score_language, score_math, score_essay, score_overall
))
