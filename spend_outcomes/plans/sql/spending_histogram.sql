-- Thirty equal bins of each category's spending in a segment.
-- uses: usable_by_segment
WITH ranged AS (
    SELECT *, min(per_capita) OVER own AS low,
        max(per_capita) OVER own - min(per_capita) OVER own AS span
    FROM usable_by_segment
    WHERE per_capita IS NOT NULL
    WINDOW own AS (PARTITION BY state, size_band, category)
), binned AS (
    SELECT *, CASE WHEN span < 1e-9 THEN 0
        ELSE least(29, floor((per_capita - low) / (span / 30) + 1e-9)) END::INTEGER AS bin
    FROM ranged
)
SELECT state, size_band, category, bin,
    low + bin * (span / 30) AS lower_edge,
    low + (bin + 1) * (span / 30) AS upper_edge,
    count(*) AS value_count
FROM binned
GROUP BY ALL
