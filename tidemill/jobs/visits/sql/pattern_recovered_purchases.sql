WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY visitor_id ORDER BY ts, seq) AS place
    FROM site_events
    WHERE visitor_id IS NOT NULL AND ts IS NOT NULL
), visits AS (
    SELECT *, min(place) FILTER (event_name IS DISTINCT FROM 'error')
        OVER (PARTITION BY visitor_id ORDER BY place DESC) - place AS errors
    FROM numbered
)
SELECT e.seq AS first_seq, c.seq AS cart_seq, arg_min(b.seq, b.place) AS buy_seq, visitor_id,
    e.errors::INT AS error_count, c.price AS cart_price, arg_min(b.price, b.place) AS buy_price
FROM visits e JOIN visits c USING (visitor_id) JOIN visits b USING (visitor_id)
WHERE e.errors >= 3 AND c.event_name = 'cart' AND c.place > e.place
  AND b.event_name = 'buy' AND b.place > c.place AND b.price > c.price AND b.ts < e.ts + INTERVAL 10 MINUTE
GROUP BY ALL
