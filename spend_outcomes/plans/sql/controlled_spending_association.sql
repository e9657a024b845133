-- Each feature's slope on the overall score within state and size band, other spending held equal.
-- uses: build_training_table, build_municipality_profile
WITH cells AS (
    SELECT feature, state, size_band, per_capita AS x, training.score_overall AS y,
        coalesce(sum(per_capita) OVER (PARTITION BY entity_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW), 0) AS z
    FROM build_training_table training JOIN build_municipality_profile USING (entity_id)
), centered AS (
    SELECT *, x - avg(x) OVER alike AS dx, y - avg(y) OVER alike AS dy, z - avg(z) OVER alike AS dz
    FROM cells
    WINDOW alike AS (PARTITION BY feature, state, size_band)
), residuals AS (
    SELECT *,
        CASE WHEN sum(dz * dz) OVER own > 1e-26 * sum(z * z) OVER own
            THEN dz / sum(dz * dz) OVER own ELSE 0 END AS lever,
        dx - lever * sum(dx * dz) OVER own AS rx,
        dy - lever * sum(dy * dz) OVER own AS ry
    FROM centered
    WINDOW own AS (PARTITION BY feature)
), sums AS (
    SELECT feature, count(*) AS municipality_count,
        count(DISTINCT (state, size_band)) AS group_count,
        sum(rx * rx) AS xx, sum(rx * ry) AS xy, sum(ry * ry) AS yy,
        municipality_count - group_count - 2 AS freedom,
        freedom > 0 AND xx > 1e-10 * sum(x * x) AND yy > 1e-10 * sum(y * y) AS is_determined
    FROM residuals
    GROUP BY feature
)
SELECT feature, municipality_count, group_count,
    CASE WHEN is_determined THEN xy / xx END AS slope,
    CASE WHEN is_determined THEN sqrt(greatest(yy - xy * xy / xx, 0) / freedom / xx) END AS std_error,
    CASE WHEN is_determined THEN xy / sqrt(xx * yy) END AS partial_r
FROM sums
