WITH points AS (
    SELECT point_id, pos_x, CASE WHEN isfinite(response) THEN pos_x END AS x,
           CASE WHEN isfinite(response) THEN response END AS y
    FROM feature_points
    WHERE isfinite(pos_x)
)
SELECT point_id, count(y) OVER before AS trained_on,
       CASE WHEN count(y) OVER before >= 10 AND min(x) OVER before < max(x) OVER before
            THEN regr_intercept(y, x) OVER before + regr_slope(y, x) OVER before * pos_x END AS prediction
FROM points
WINDOW before AS (ORDER BY point_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
