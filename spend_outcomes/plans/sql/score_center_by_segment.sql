-- Mean and median of each score over a segment's long rows.
-- uses: line_scores_by_segment
SELECT state, size_band, score_name,
    count(score) AS value_count, avg(score) AS mean_score, median(score) AS median_score
FROM line_scores_by_segment
GROUP BY ALL
