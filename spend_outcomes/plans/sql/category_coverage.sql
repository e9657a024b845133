-- How many municipalities report each category, and its mean with and without the others.
-- uses: build_ranking_table
SELECT category,
    count(reported.per_capita) AS reporting,
    count(*) - count(reported.per_capita) AS zero_filled,
    avg(reported.per_capita) AS mean_reported,
    avg(filled.per_capita) AS mean_filled,
    regexp_matches(category, '[^\t-\r\x85\p{Z}]') AS is_feature
FROM build_ranking_table AS filled LEFT JOIN reported_cells AS reported USING (entity_id, category)
GROUP BY category
