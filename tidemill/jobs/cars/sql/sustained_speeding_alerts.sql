WITH readings AS (
    SELECT *, count(*) FILTER (speed <= 60) OVER (PARTITION BY car_id ORDER BY ts DESC, seq DESC) AS episode
    FROM car_readings
    WHERE speed IS NOT NULL AND ts IS NOT NULL
), timed AS (
    SELECT *, min(ts) OVER (PARTITION BY car_id, episode) + INTERVAL 5 SECOND AS alerted_at FROM readings
)
SELECT car_id, first(seq ORDER BY ts, seq) AS first_seq, max(speed) FILTER (ts <= alerted_at) AS top_speed, alerted_at
FROM timed
GROUP BY car_id, episode, alerted_at
HAVING count(*) FILTER (speed <= 60 AND ts <= alerted_at) = 0
