SELECT event_day, event_name,
       (row_number() OVER (PARTITION BY event_day, event_name ORDER BY price DESC))::INT AS place_no, price
FROM (SELECT DISTINCT ts::DATE AS event_day, event_name, price FROM site_events)
WHERE event_day IS NOT NULL AND event_name IS NOT NULL AND price IS NOT NULL
QUALIFY place_no <= 2
