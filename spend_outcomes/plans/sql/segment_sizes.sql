-- What lies in every segment.
-- uses: profile_by_segment, long_by_segment, ranked_by_segment
WITH members AS (
    SELECT state, size_band, 'profile' AS kind FROM profile_by_segment
    UNION ALL
    SELECT state, size_band, 'long' FROM long_by_segment
    UNION ALL
    SELECT state, size_band, 'ranked' FROM ranked_by_segment
)
SELECT state, size_band,
    count(*) FILTER (kind = 'profile') AS profile_rows,
    count(*) FILTER (kind = 'long') AS long_rows,
    count(*) FILTER (kind = 'ranked') AS ranking_municipalities
FROM members
GROUP BY ALL
