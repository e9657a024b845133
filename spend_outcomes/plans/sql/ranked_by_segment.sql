-- Every reporting municipality once for each segment that it belongs to.
-- uses: profile_by_segment, reported_cells
SELECT * FROM profile_by_segment WHERE entity_id IN (SELECT entity_id FROM reported_cells)
