-- Every spending line with its municipality's attributes and the amount per inhabitant.
-- uses: spending_lines, municipality_attributes
SELECT *, amount / nullif(population, 0) AS per_capita
FROM spending_lines JOIN municipality_attributes USING (entity_id)
