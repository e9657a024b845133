-- The ten highest and lowest municipalities of a segment on each score.
-- uses: ranked_by_segment
WITH directed AS (
    SELECT *, unnest(['highest', 'lowest']) AS direction
    FROM ranked_by_segment
    UNPIVOT INCLUDE NULLS (score FOR score_name IN (
        score_science, score_humanities, score_language, score_math, score_essay, score_overall
    ))
)
SELECT state, size_band, score_name, direction,
    (row_number() OVER (
        PARTITION BY state, size_band, score_name, direction
        ORDER BY round(if(direction = 'highest', -score, score), 6) NULLS LAST, entity_id
    ))::INTEGER AS rank,
    entity_id, entity_name, score
FROM directed
QUALIFY rank <= 10
