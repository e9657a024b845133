-- The plane of the overall score over education and health spending in a segment.
-- uses: ranking_by_segment
WITH points AS (
    SELECT state, size_band, entity_id, score_overall AS y,
        coalesce(max(per_capita) FILTER (category = 'Educação'), 0) AS e,
        coalesce(max(per_capita) FILTER (category = 'Saúde'), 0) AS h
    FROM ranking_by_segment
    WHERE score_overall IS NOT NULL
    GROUP BY ALL
), moments AS (
    SELECT state, size_band, count(*) AS municipality_count,
        avg(e) AS mean_e, avg(h) AS mean_h, avg(y) AS mean_y,
        var_pop(e) AS ee, var_pop(h) AS hh, var_pop(y) AS yy,
        covar_pop(e, h) AS eh, covar_pop(e, y) AS ey, covar_pop(h, y) AS hy,
        count(*) >= 3 AND least(max(e) - min(e), max(h) - min(h)) >= 1e-9
            AND pow(corr(e, h), 2) <= 1 - 1e-9 AS solvable,
        max(y) - min(y) >= 1e-9 AS score_varies
    FROM points
    GROUP BY state, size_band
), slopes AS (
    SELECT *,
        CASE WHEN solvable THEN (ey - hy * eh / hh) / (ee - eh * eh / hh) END AS education_slope,
        CASE WHEN solvable THEN (hy - ey * eh / ee) / (hh - eh * eh / ee) END AS health_slope
    FROM moments
)
SELECT state, size_band, municipality_count,
    mean_y - education_slope * mean_e - health_slope * mean_h AS intercept,
    education_slope, health_slope,
    CASE WHEN score_varies THEN (education_slope * ey + health_slope * hy) / yy END AS r2
FROM slopes
