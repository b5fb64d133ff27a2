WITH events AS MATERIALIZED (
    SELECT *, row_number() OVER visit AS place,
           count(*) FILTER (event_name = 'cart') OVER visit AS carts,
           count(*) FILTER (event_name = 'buy') OVER visit AS buys
    FROM site_events
    WHERE visitor_id IS NOT NULL AND ts IS NOT NULL
    WINDOW visit AS (PARTITION BY visitor_id ORDER BY ts, seq)
)
SELECT v.seq AS view_seq, c.seq AS cart_seq, b.seq AS buy_seq, v.visitor_id,
       c.carts = v.carts + 1 AND b.buys = c.buys + 1 AS is_next
FROM events v
JOIN events c ON c.visitor_id = v.visitor_id AND c.place > v.place AND c.ts < v.ts + INTERVAL 5 MINUTE
JOIN events b ON b.visitor_id = c.visitor_id AND b.place > c.place AND b.ts < c.ts + INTERVAL 5 MINUTE
WHERE v.event_name = 'view' AND c.event_name = 'cart' AND b.event_name = 'buy' AND b.ts < v.ts + INTERVAL 5 MINUTE
