SELECT seq AS view_seq, lead(seq) OVER visit AS cart_seq, lead(seq, 2) OVER visit AS buy_seq, visitor_id,
       lead(ts, 2) OVER visit AS match_time
FROM site_events
WHERE visitor_id IS NOT NULL AND ts IS NOT NULL
WINDOW visit AS (PARTITION BY visitor_id ORDER BY ts, seq)
QUALIFY event_name = 'view' AND lead(event_name) OVER visit = 'cart' AND lead(event_name, 2) OVER visit = 'buy'
