-- The default categories side by side.
-- uses: default_category_lines
SELECT entity_id, score_overall,
    coalesce(avg(per_capita) FILTER (category = 'Educação'), 0) AS education_per_capita,
    coalesce(avg(per_capita) FILTER (category = 'Saúde'), 0) AS health_per_capita,
    coalesce(avg(per_capita) FILTER (category = 'Urbanismo'), 0) AS urbanism_per_capita,
    coalesce(avg(per_capita) FILTER (category = 'Assistência Social'), 0) AS welfare_per_capita,
    coalesce(avg(per_capita) FILTER (category = 'Cultura'), 0) AS culture_per_capita,
    coalesce(avg(per_capita) FILTER (category = 'Administração'), 0) AS administration_per_capita,
    coalesce(avg(per_capita) FILTER (category = 'Saneamento Básico'), 0) AS sanitation_per_capita
FROM default_category_lines
WHERE per_capita IS NOT NULL AND score_overall IS NOT NULL
GROUP BY ALL
