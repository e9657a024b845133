-- Thirty equal bins of each score over a segment's long rows.
-- uses: line_scores_by_segment
WITH ranged AS (
    SELECT *, min(score) OVER own AS low, max(score) OVER own - min(score) OVER own AS span
    FROM line_scores_by_segment
    WHERE score IS NOT NULL
    WINDOW own AS (PARTITION BY state, size_band, score_name)
), binned AS (
    SELECT *, CASE WHEN span < 1e-9 THEN 0
        ELSE least(29, floor((score - low) / (span / 30) + 1e-9)) END::INTEGER AS bin
    FROM ranged
)
SELECT state, size_band, score_name, bin,
    low + bin * (span / 30) AS lower_edge,
    low + (bin + 1) * (span / 30) AS upper_edge,
    count(*) AS value_count
FROM binned
GROUP BY ALL
