WITH entries AS (
    SELECT point_id, generate_subscripts(features, 1)::INT AS feature_no, unnest(features) AS entry
    FROM feature_points
    WHERE len(features) = 8 AND len([x FOR x IN features IF isfinite(x)]) = 8
)
SELECT point_id, feature_no,
       CASE WHEN min(entry) OVER feature = max(entry) OVER feature THEN 0
            ELSE (entry - avg(entry) OVER feature) / stddev_samp(entry) OVER feature END AS scaled
FROM entries
WINDOW feature AS (PARTITION BY feature_no)
