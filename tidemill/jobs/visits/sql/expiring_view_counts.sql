WITH events AS (
    SELECT *, max(ts) FILTER (event_name = 'view')
                  OVER (PARTITION BY visitor_id ORDER BY ts,
                      seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS written
    FROM site_events
    WHERE visitor_id IS NOT NULL AND ts IS NOT NULL
), lives AS (
    SELECT *, count(*) FILTER (ts >= written + INTERVAL 10 MINUTE)
               OVER (PARTITION BY visitor_id ORDER BY ts, seq) AS life
    FROM events
)
SELECT seq, visitor_id,
       count(*) FILTER (event_name = 'view') OVER (PARTITION BY visitor_id, life ORDER BY ts, seq) AS view_count
FROM lives
QUALIFY event_name = 'buy'
