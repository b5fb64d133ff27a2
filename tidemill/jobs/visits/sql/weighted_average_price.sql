SELECT visitor_id, event_name,
       coalesce(sum(volume) FILTER (price IS NOT NULL AND volume > 0), 0)::BIGINT AS total_volume,
       sum(price * volume) FILTER (volume > 0) / nullif(total_volume, 0) AS weighted_price
FROM site_events
WHERE visitor_id IS NOT NULL AND event_name IN ('cart', 'buy')
GROUP BY visitor_id, event_name
