WITH live AS (
    SELECT * FROM account_changes QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY seq DESC) = 1
               AND is_upsert
)
SELECT tier, count(*) AS account_count, sum(credit_limit) AS limit_sum, min(credit_limit) AS limit_min,
       max(credit_limit) AS limit_max, count(DISTINCT address.city) AS city_count
FROM live
GROUP BY tier
