WITH hours AS (
    SELECT channel, date_trunc('hour', ts) AS hour_start, count(*) AS orders, coalesce(sum(amount), 0) AS amount
    FROM shop_orders
    WHERE ts IS NOT NULL
    GROUP BY ALL
)
SELECT channel, date_trunc('day', hour_start - INTERVAL 6 HOUR) + INTERVAL 6 HOUR AS day_start,
       count(*)::INT AS active_hours,
       sum(orders)::BIGINT AS order_count, sum(amount)::BIGINT AS total_amount,
       first(hour_start ORDER BY orders DESC, hour_start) AS peak_hour, max(orders) AS peak_count
FROM hours
GROUP BY ALL
