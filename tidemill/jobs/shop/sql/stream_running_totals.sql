SELECT seq, product,
       row_number() OVER by_row AS sort_no,
       (sum(coalesce(amount, 0)) OVER by_time)::BIGINT AS running_amount,
       (sum(coalesce(amount, 0)) OVER (by_time RANGE INTERVAL 1 HOUR PRECEDING))::BIGINT AS hour_amount,
       (sum(coalesce(amount, 0)) OVER (by_row ROWS 2 PRECEDING))::BIGINT AS last3_amount
FROM shop_orders
WHERE product IS NOT NULL AND ts IS NOT NULL
WINDOW by_time AS (PARTITION BY product ORDER BY ts), by_row AS (PARTITION BY product ORDER BY ts, seq)
