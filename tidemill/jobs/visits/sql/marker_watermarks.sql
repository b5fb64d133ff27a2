SELECT seq, visitor_id,
       max(ts) FILTER (event_name = 'ping')
           OVER (PARTITION BY visitor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_ts,
       coalesce(ts <= watermark_ts, false) AS is_late
FROM site_events
WHERE visitor_id IS NOT NULL AND ts IS NOT NULL
