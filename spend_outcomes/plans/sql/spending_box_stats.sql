-- The notched box plot of each category's spending in a segment.
-- uses: usable_by_segment
WITH boxes AS (
    SELECT state, size_band, category, count(*) AS value_count,
        quantile_cont(per_capita, 0.25) AS q1,
        quantile_cont(per_capita, 0.5) AS median,
        quantile_cont(per_capita, 0.75) AS q3
    FROM usable_by_segment
    WHERE per_capita IS NOT NULL
    GROUP BY ALL
), placed AS (
    SELECT *,
        per_capita BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM usable_by_segment JOIN boxes USING (state, size_band, category)
)
SELECT state, size_band, category, value_count, q1, median, q3,
    min(per_capita) FILTER (inside) AS lower_whisker,
    max(per_capita) FILTER (inside) AS upper_whisker,
    count(*) FILTER (NOT inside) AS outlier_count,
    median - 1.57 * (q3 - q1) / sqrt(value_count) AS notch_low,
    median + 1.57 * (q3 - q1) / sqrt(value_count) AS notch_high
FROM placed
GROUP BY ALL
