-- The places of each score bin in the three splits, by largest remainder in two cuts.
-- uses: build_training_table
WITH scored AS (
    SELECT score_overall, min(score_overall) OVER () AS low, max(score_overall) OVER () AS high
    FROM (SELECT DISTINCT entity_id, score_overall FROM build_training_table)
), bins AS (
    SELECT CASE WHEN high = low THEN 0
            ELSE greatest(0, ceil(10 * (score_overall - low) / (high - low) - 1e-9) - 1)
        END::INTEGER AS target_bin,
        count(*) AS municipality_count,
        min(score_overall) AS lowest_score, max(score_overall) AS highest_score
    FROM scored
    GROUP BY ALL
), totals AS (
    SELECT *, (sum(municipality_count) OVER ())::BIGINT AS everyone,
        (3 * everyone + 9) // 10 AS all_held, (all_held + 1) // 2 AS all_tested
    FROM bins
), first_cut AS (
    SELECT *, all_held * municipality_count // everyone + (
        row_number() OVER (ORDER BY all_held * municipality_count % everyone DESC, target_bin)
        <= all_held - sum(all_held * municipality_count // everyone) OVER ()
    )::BIGINT AS held
    FROM totals
), second_cut AS (
    SELECT *, all_tested * held // all_held + (
        row_number() OVER (ORDER BY all_tested * held % all_held DESC, target_bin)
        <= all_tested - sum(all_tested * held // all_held) OVER ()
    )::BIGINT AS tested
    FROM first_cut
)
SELECT target_bin, municipality_count, lowest_score, highest_score,
    municipality_count - held AS train_rows, held - tested AS validation_rows, tested AS test_rows
FROM second_cut
