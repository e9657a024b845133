-- The ten highest and lowest positive spenders of a segment in each category.
-- uses: ranking_by_segment
WITH directed AS (
    SELECT *, unnest(['highest', 'lowest']) AS direction
    FROM ranking_by_segment
    WHERE per_capita > 0
)
SELECT state, size_band, category, direction,
    (row_number() OVER (
        PARTITION BY state, size_band, category, direction
        ORDER BY if(direction = 'highest', -per_capita, per_capita), entity_id
    ))::INTEGER AS rank,
    entity_id, entity_name, per_capita
FROM directed
QUALIFY rank <= 10
