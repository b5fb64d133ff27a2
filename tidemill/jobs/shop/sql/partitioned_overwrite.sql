WITH loaded AS (
    SELECT coalesce(strftime(ts, '%Y-%m-%d'), '__DEFAULT_PARTITION__') AS order_day,
           coalesce(nullif(currency, ''), '__DEFAULT_PARTITION__') AS currency, channel, amount, ts
    FROM shop_orders
), restated AS (
    FROM loaded WHERE channel = 'web' AND amount > 2 AND ts::DATE = (SELECT max(ts)::DATE FROM shop_orders)
)
SELECT order_day, currency, count(*) AS order_count, coalesce(sum(amount), 0)::BIGINT AS total_amount
FROM (
    FROM loaded ANTI JOIN restated USING (order_day, currency) WHERE ts IS NOT NULL OR channel = 'store'
    UNION ALL
    FROM restated
)
GROUP BY ALL
