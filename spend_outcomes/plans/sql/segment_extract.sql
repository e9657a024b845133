-- The default categories' lines of one state and size band.
-- uses: default_category_lines
SELECT entity_id, entity_name, state, size_band, category, amount, population, per_capita,
    score_overall
FROM default_category_lines
WHERE state = 'QA' AND size_band = '9 a 25 mil'
