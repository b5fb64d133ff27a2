WITH events AS (
    SELECT *, row_number() OVER visit AS place, lag(seq) OVER visit AS seq_before,
           coalesce(sign(price - lag(price) OVER visit), 0) AS direction
    FROM site_events
    WHERE visitor_id IS NOT NULL AND ts IS NOT NULL AND price IS NOT NULL
    WINDOW visit AS (PARTITION BY visitor_id ORDER BY ts, seq)
), runs AS (
    SELECT visitor_id, direction, min(place) AS first_place, max(place) AS last_place,
           arg_min(seq_before, place) AS from_seq,
           arg_max(seq, place) AS to_seq, min(price) AS lowest, avg(price) AS mean, max(ts) AS until
    FROM (SELECT *, place - row_number() OVER (PARTITION BY visitor_id, direction ORDER BY place) AS island FROM events)
    GROUP BY visitor_id, direction, island
)
SELECT fall.to_seq AS bottom_seq, fall.visitor_id, fall.from_seq AS start_seq, rise.to_seq AS end_seq,
       fall.lowest AS bottom_price,
       (rise.last_place - fall.first_place + 2)::INT AS event_count, fall.mean AS avg_down_price,
       rise.until AS match_time
FROM runs fall JOIN runs rise ON rise.visitor_id = fall.visitor_id AND rise.first_place = fall.last_place + 1
WHERE fall.direction = -1 AND rise.direction = 1
