-- Eight statistics of each category's spending in a segment.
-- uses: usable_by_segment
SELECT state, size_band, category, count(*) AS value_count,
    avg(per_capita) AS mean, stddev_samp(per_capita) AS std_dev, min(per_capita) AS minimum,
    quantile_cont(per_capita, 0.25) AS q1,
    quantile_cont(per_capita, 0.5) AS median,
    quantile_cont(per_capita, 0.75) AS q3,
    max(per_capita) AS maximum
FROM usable_by_segment
GROUP BY ALL
