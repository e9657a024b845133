-- Every cell of the ranking table once for each segment that it belongs to.
-- uses: build_ranking_table, ranked_by_segment
SELECT segment.*, category, per_capita
FROM ranked_by_segment AS segment JOIN build_ranking_table USING (entity_id)
