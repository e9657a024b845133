-- The box plot of each score over a segment's long rows.
-- uses: line_scores_by_segment
WITH boxes AS (
    SELECT state, size_band, score_name, count(*) AS value_count,
        quantile_cont(score, 0.25) AS q1,
        quantile_cont(score, 0.5) AS median,
        quantile_cont(score, 0.75) AS q3
    FROM line_scores_by_segment
    WHERE score IS NOT NULL
    GROUP BY ALL
), placed AS (
    SELECT *,
        score BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM line_scores_by_segment JOIN boxes USING (state, size_band, score_name)
)
SELECT state, size_band, score_name, value_count, q1, median, q3,
    min(score) FILTER (inside) AS lower_whisker,
    max(score) FILTER (inside) AS upper_whisker,
    count(*) FILTER (NOT inside) AS outlier_count
FROM placed
GROUP BY ALL
