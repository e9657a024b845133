-- Each scored municipality's point per category, with its place on four trend lines.
-- uses: build_ranking_table, spending_score_trendline
WITH placed AS (
    SELECT point.*, line.state <> 'ALL' AS in_state, line.size_band <> 'ALL' AS in_band,
        intercept + slope * per_capita AS trend
    FROM build_ranking_table point JOIN spending_score_trendline line USING (category)
    WHERE score_overall IS NOT NULL
        AND line.state IN ('ALL', point.state) AND line.size_band IN ('ALL', point.size_band)
)
SELECT entity_id, category, entity_name, state, size_band, per_capita, score_overall,
    max(trend) FILTER (NOT in_state AND NOT in_band) AS trend_nationwide,
    max(trend) FILTER (in_state AND NOT in_band) AS trend_state,
    max(trend) FILTER (NOT in_state AND in_band) AS trend_band,
    max(trend) FILTER (in_state AND in_band) AS trend_state_band
FROM placed
GROUP BY ALL
