WITH spans AS (
    SELECT *, ts + to_minutes(CASE event_name WHEN 'buy' THEN 1 WHEN 'ping' THEN 5 ELSE 30 END) AS until
    FROM site_events
    WHERE visitor_id IS NOT NULL AND ts IS NOT NULL
), marked AS (
    SELECT *, max(until)
               OVER (PARTITION BY visitor_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM spans
), numbered AS (
    SELECT *, count(*) FILTER (ts > reach) OVER (PARTITION BY visitor_id ORDER BY ts, seq) AS session_no FROM marked
)
SELECT visitor_id, min(ts) AS session_start, max(until) AS session_end, count(*) AS event_count,
       count(*) FILTER (event_name = 'buy') AS buy_count
FROM numbered
GROUP BY visitor_id, session_no
