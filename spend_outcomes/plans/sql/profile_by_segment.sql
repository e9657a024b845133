-- Every profile once for each segment that it belongs to.
-- uses: build_municipality_profile
SELECT * REPLACE ('ALL' AS state, 'ALL' AS size_band) FROM build_municipality_profile
UNION ALL
SELECT * REPLACE ('ALL' AS size_band) FROM build_municipality_profile WHERE state <> 'ALL'
UNION ALL
SELECT * REPLACE ('ALL' AS state) FROM build_municipality_profile WHERE size_band <> 'ALL'
UNION ALL
SELECT * FROM build_municipality_profile WHERE state <> 'ALL' AND size_band <> 'ALL'
