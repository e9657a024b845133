-- Each category's share of a segment's spending per inhabitant.
-- uses: ranking_by_segment
SELECT state, size_band, category, sum(per_capita) AS total_per_capita,
    100 * sum(per_capita) / nullif(sum(sum(per_capita)) OVER (PARTITION BY state, size_band), 0)
        AS share_pct
FROM ranking_by_segment
GROUP BY state, size_band, category
