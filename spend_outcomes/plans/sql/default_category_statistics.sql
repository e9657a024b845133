-- Eight statistics as rows, with the default categories as columns.
-- uses: default_category_lines
WITH described AS (
    SELECT category, [
        count(per_capita), avg(per_capita), stddev_samp(per_capita), min(per_capita),
        quantile_cont(per_capita, 0.25), median(per_capita), quantile_cont(per_capita, 0.75),
        max(per_capita)
    ] AS figures
    FROM default_category_lines
    GROUP BY category
), measures AS (
    SELECT unnest(['count', 'mean', 'std', 'min', '25%', '50%', '75%', 'max']) AS statistic,
        unnest(range(1, 9)) AS place, unnest([0]) AS if_absent
)
SELECT statistic,
    coalesce((SELECT figures FROM described WHERE category = 'Educação')[place],
        if_absent) AS education,
    coalesce((SELECT figures FROM described WHERE category = 'Saúde')[place],
        if_absent) AS health,
    coalesce((SELECT figures FROM described WHERE category = 'Urbanismo')[place],
        if_absent) AS urbanism,
    coalesce((SELECT figures FROM described WHERE category = 'Assistência Social')[place],
        if_absent) AS welfare,
    coalesce((SELECT figures FROM described WHERE category = 'Cultura')[place],
        if_absent) AS culture,
    coalesce((SELECT figures FROM described WHERE category = 'Administração')[place],
        if_absent) AS administration,
    coalesce((SELECT figures FROM described WHERE category = 'Saneamento Básico')[place],
        if_absent) AS sanitation
FROM measures
