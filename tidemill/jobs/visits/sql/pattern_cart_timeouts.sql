WITH carts AS (
    SELECT *, min({'ts': ts, 'seq': seq}) FILTER (event_name = 'buy')
                  OVER (PARTITION BY visitor_id ORDER BY ts DESC, seq DESC) AS buy
    FROM site_events
    WHERE visitor_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY event_name = 'cart'
)
SELECT seq AS cart_seq, visitor_id, coalesce(buy.ts >= ts + INTERVAL 10 MINUTE, true) AS timed_out,
       CASE WHEN NOT timed_out THEN buy.seq END AS buy_seq,
       CASE WHEN timed_out THEN ts + INTERVAL 10 MINUTE ELSE buy.ts END AS decided_at
FROM carts
