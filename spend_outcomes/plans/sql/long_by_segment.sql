-- Every long row once for each segment that it belongs to.
-- uses: build_spending_long
SELECT * REPLACE ('ALL' AS state, 'ALL' AS size_band) FROM build_spending_long
UNION ALL
SELECT * REPLACE ('ALL' AS size_band) FROM build_spending_long WHERE state <> 'ALL'
UNION ALL
SELECT * REPLACE ('ALL' AS state) FROM build_spending_long WHERE size_band <> 'ALL'
UNION ALL
SELECT * FROM build_spending_long WHERE state <> 'ALL' AND size_band <> 'ALL'
