SELECT product, time_bucket(INTERVAL 500 MILLISECOND, ts) - to_milliseconds(500 * back) AS window_start,
       count(*) AS order_count, coalesce(sum(amount), 0)::BIGINT AS total_amount
FROM (SELECT *, unnest(range(5)) AS back FROM shop_orders WHERE product IS NOT NULL AND ts IS NOT NULL)
GROUP BY ALL
