SELECT visitor_id, ts AS last_seen, ts + INTERVAL 30 MINUTE AS fired_at
FROM (SELECT DISTINCT visitor_id, ts FROM site_events WHERE visitor_id IS NOT NULL AND ts IS NOT NULL)
QUALIFY coalesce(lead(ts) OVER (PARTITION BY visitor_id ORDER BY ts) > fired_at, true)
