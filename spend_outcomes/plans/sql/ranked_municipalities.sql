-- The profiles of the municipalities that report some category.
-- uses: build_municipality_profile, reported_cells
SELECT * FROM build_municipality_profile WHERE entity_id IN (SELECT entity_id FROM reported_cells)
