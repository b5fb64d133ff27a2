WITH RECURSIVE events AS MATERIALIZED (
    SELECT *, price::VARCHAR::DECIMAL(18, 2) AS cents,
           row_number() OVER (PARTITION BY visitor_id ORDER BY ts, seq) AS place
    FROM site_events
    WHERE visitor_id IS NOT NULL AND ts IS NOT NULL
), baskets AS (
    SELECT seq AS view_seq, visitor_id, seq AS last_seq, 0 AS cart_count, 0::DECIMAL(18, 2) AS total_price, place
    FROM events
    WHERE event_name = 'view'
    UNION ALL
    SELECT view_seq, e.visitor_id, e.seq, cart_count + 1, total_price + cents, e.place
    FROM baskets b JOIN events e ON e.visitor_id = b.visitor_id AND e.place = b.place + 1
    WHERE event_name = 'cart' AND volume IS NOT NULL AND total_price + cents <= 100
)
SELECT * EXCLUDE (place)
FROM baskets
WHERE cart_count > 0
QUALIFY cart_count = max(cart_count) OVER (PARTITION BY view_seq)
