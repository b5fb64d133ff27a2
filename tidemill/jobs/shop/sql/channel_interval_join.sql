SELECT w.seq AS web_seq, s.seq AS store_seq, coalesce(w.user_id, s.user_id) AS user_id,
       epoch_ms(s.ts) - epoch_ms(w.ts) AS gap_ms
FROM (FROM shop_orders WHERE channel = 'web') w
FULL JOIN (FROM shop_orders WHERE channel = 'store') s
    ON w.user_id = s.user_id AND s.ts >= w.ts AND s.ts < w.ts + INTERVAL 10 MINUTE
