WITH entries AS (
    SELECT point_id, generate_subscripts(features, 1) AS feature_no, unnest(features) AS entry
    FROM feature_points
    WHERE len(features) = 8 AND len([x FOR x IN features IF isfinite(x)]) = 8
)
SELECT point_id, sum(abs(entry)) AS l1_norm, sqrt(sum(entry ** 2)) AS l2_norm, max(abs(entry)) AS max_norm,
       sum(entry * mean) AS dot_mean, sqrt(sum((entry - mean) ** 2)) AS euclidean_distance,
       coalesce(1 - dot_mean / nullif(l2_norm * sqrt(sum(mean ** 2)), 0), 0) AS cosine_distance
FROM (SELECT *, avg(entry) OVER (PARTITION BY feature_no) AS mean FROM entries)
GROUP BY point_id
