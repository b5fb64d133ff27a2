WITH web AS (
    SELECT product, time_bucket(INTERVAL 10 SECOND, ts) + INTERVAL 9999 MILLISECOND AS group_time,
           coalesce(sum(amount), 0) AS total
    FROM shop_orders
    WHERE channel = 'web'
    GROUP BY ALL
)
SELECT time_bucket(INTERVAL 20 SECOND, group_time) AS window_start, count(*) AS pair_count,
       sum(total)::BIGINT AS web_total
FROM web JOIN shop_orders s ON s.product = web.product AND s.ts BETWEEN group_time AND group_time + INTERVAL 10 SECOND
WHERE s.channel = 'store'
GROUP BY ALL
