-- Within a run of views every match but the last takes four, so each rule advances by a fixed stride.
WITH events AS (
    SELECT *, count(*) FILTER (event_name IS DISTINCT FROM 'view')
               OVER (PARTITION BY visitor_id ORDER BY ts, seq) AS run_no
    FROM site_events
    WHERE visitor_id IS NOT NULL AND ts IS NOT NULL
), starts AS (
    SELECT visitor_id, seq, row_number() OVER run - 1 AS place, lead(seq, 2) OVER run AS third,
           lead(seq, 3) OVER run AS fourth
    FROM events
    WHERE event_name = 'view'
    WINDOW run AS (PARTITION BY visitor_id, run_no ORDER BY ts, seq)
    QUALIFY third IS NOT NULL
)
SELECT skip_rule, seq AS first_seq, coalesce(fourth, third) AS last_seq, visitor_id
FROM starts
JOIN (VALUES ('to_next', 1), ('to_first_b', 2), ('to_last_b', 3), ('past_last', 4)) rules(skip_rule, stride)
    ON place % stride = 0
UNION ALL SELECT 'no_skip', seq, third, visitor_id FROM starts
UNION ALL SELECT 'no_skip', seq, fourth, visitor_id FROM starts WHERE fourth IS NOT NULL
