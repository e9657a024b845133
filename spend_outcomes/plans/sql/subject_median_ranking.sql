-- The subjects of a segment by their median across municipalities.
-- uses: ranked_by_segment
WITH medians AS (
    SELECT state, size_band, subject, median(score) AS median_score
    FROM ranked_by_segment
    UNPIVOT INCLUDE NULLS (score FOR subject IN (
        score_science, score_humanities, score_language, score_math, score_essay
    ))
    GROUP BY ALL
), ranked AS (
    SELECT *, (row_number() OVER (
        PARTITION BY state, size_band
        ORDER BY round(median_score, 6) DESC NULLS LAST, list_position(
            ['score_science', 'score_humanities', 'score_language', 'score_math', 'score_essay'],
            subject
        )
    ))::INTEGER AS rank
    FROM medians
)
SELECT *, rank = 1 AND median_score IS NOT NULL AS is_best FROM ranked
