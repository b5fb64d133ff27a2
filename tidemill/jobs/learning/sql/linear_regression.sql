WITH points AS (SELECT pos_x, response FROM feature_points WHERE isfinite(pos_x) AND isfinite(response)),
     line AS (
         SELECT regr_intercept(response, pos_x) AS intercept, regr_slope(response, pos_x) AS slope
         FROM points
         HAVING count(DISTINCT pos_x) > 1
     )
SELECT any_value(intercept) AS theta0, any_value(slope) AS theta1, count(*) AS point_count,
       sqrt(avg((response - intercept - slope * pos_x) ** 2)) AS rmse
FROM points LEFT JOIN line ON true
