-- The states, size bands and categories to choose from.
-- uses: build_municipality_profile, reported_cells
WITH choices AS (
    SELECT 'state' AS option_kind, state AS option_value FROM build_municipality_profile
    UNION
    SELECT 'size_band', size_band FROM build_municipality_profile
    UNION
    SELECT 'category', category FROM reported_cells
)
SELECT *,
    (row_number() OVER (PARTITION BY option_kind ORDER BY option_value))::INTEGER AS sort_order
FROM choices
WHERE option_value IS NOT NULL
