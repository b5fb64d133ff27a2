SELECT seq,
       lag(product, 1, 'none') OVER history AS previous_product,
       lead(ts) OVER history AS next_ts,
       CASE WHEN amount IS NOT NULL THEN lead(seq, coalesce(amount, 0)) OVER history END AS ahead_seq
FROM shop_orders
WHERE user_id IS NOT NULL AND ts IS NOT NULL
WINDOW history AS (PARTITION BY user_id ORDER BY ts, seq)
