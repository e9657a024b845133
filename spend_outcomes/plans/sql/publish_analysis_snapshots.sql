-- What the two snapshots hold per municipality.
-- uses: build_municipality_profile, build_spending_long
SELECT profile.entity_id, profile.entity_name, profile.state, profile.size_band,
    profile.score_overall,
    count(line.entity_id) AS long_rows,
    count(DISTINCT category) AS category_count,
    sum(per_capita) AS per_capita_total
FROM build_municipality_profile AS profile
LEFT JOIN build_spending_long AS line ON line.entity_id = profile.entity_id
GROUP BY ALL
