-- Each municipality's spending per inhabitant over all categories.
-- uses: build_ranking_table
SELECT entity_id, entity_name, state, size_band, sum(per_capita) AS total_per_capita
FROM build_ranking_table
GROUP BY ALL
