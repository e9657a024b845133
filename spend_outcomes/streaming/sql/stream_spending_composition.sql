-- After its last row, the stream holds the composition of every state and of the country.
-- uses: spending_composition
SELECT state, category, total_per_capita, share_pct
FROM spending_composition
WHERE size_band = 'ALL'
