WITH totals AS (
    SELECT channel, user_id, currency, coalesce(sum(amount), 0)::BIGINT AS total FROM shop_orders GROUP BY ALL
)
SELECT coalesce(w.user_id, s.user_id) AS user_id, coalesce(w.currency, s.currency) AS currency,
       CASE WHEN w.channel IS NULL THEN 'store' WHEN s.channel IS NULL THEN 'web' ELSE 'both' END AS found_in,
       w.total AS web_amount, s.total AS store_amount
FROM (FROM totals WHERE channel = 'web') w
FULL JOIN (FROM totals WHERE channel = 'store') s ON w.user_id = s.user_id
    AND w.currency IS NOT DISTINCT FROM s.currency
