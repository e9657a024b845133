-- The five largest shares of a segment.
-- uses: spending_composition
WITH largest AS (
    SELECT state, size_band,
        (row_number() OVER (
            PARTITION BY state, size_band ORDER BY share_pct DESC NULLS LAST, category
        ))::INTEGER AS rank,
        category, share_pct
    FROM spending_composition
    QUALIFY rank <= 5
)
SELECT *,
    100 * share_pct / nullif(sum(share_pct) OVER (PARTITION BY state, size_band), 0)
        AS share_of_top_pct
FROM largest
