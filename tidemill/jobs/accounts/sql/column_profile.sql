-- Both tables must have rows.
WITH numbers AS (
    SELECT 'credit_limit' AS column_name, credit_limit::DOUBLE AS number FROM account_changes
    UNION ALL SELECT 'pos_x', pos_x FROM feature_points
    UNION ALL SELECT 'response', response FROM feature_points
    UNION ALL SELECT 'class_no', class_no FROM feature_points
), texts AS (
    SELECT 'tier' AS column_name, length(tier) AS size FROM account_changes
    UNION ALL SELECT 'prefs', length(prefs) FROM account_changes
)
SELECT column_name, count(*) - count(number) AS null_count, count(number) AS non_null_count,
       count(number) - count(finite) AS special_count, min(finite) AS min_value, max(finite) AS max_value,
       avg(finite) AS mean_value, var_samp(finite) AS sample_variance
FROM (SELECT *, CASE WHEN isfinite(number) THEN number END AS finite FROM numbers)
GROUP BY column_name
UNION ALL
SELECT column_name, count(*) - count(size), count(size), count(*) FILTER (size = 0), min(size), max(size), avg(size),
       NULL
FROM texts
GROUP BY column_name
UNION ALL
SELECT 'is_upsert', count(*) - count(is_upsert), count(is_upsert), count(*) FILTER (is_upsert), NULL, NULL, NULL, NULL
FROM account_changes
