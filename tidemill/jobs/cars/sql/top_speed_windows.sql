WITH RECURSIVE readings AS MATERIALIZED (
    SELECT *, max(ts) OVER (PARTITION BY car_id ORDER BY seq) AS newest
    FROM car_readings
    WHERE speed IS NOT NULL AND odometer IS NOT NULL AND ts IS NOT NULL
), baselines AS (
    SELECT car_id, min(seq) AS seq, arg_min(odometer, seq) AS odometer, false AS fired FROM readings GROUP BY car_id
    UNION ALL
    SELECT r.car_id, min(r.seq), arg_min(r.odometer, r.seq), true
    FROM baselines b JOIN readings r ON r.car_id = b.car_id AND r.seq > b.seq AND r.odometer - b.odometer > 50
    GROUP BY r.car_id
)
SELECT f.seq, f.car_id, max(r.speed) AS top_speed, first(r.seq ORDER BY r.speed DESC, r.seq) AS top_seq
FROM readings f JOIN readings r ON r.car_id = f.car_id AND r.seq <= f.seq AND r.ts > f.newest - INTERVAL 10 SECOND
WHERE f.seq IN (SELECT seq FROM baselines WHERE fired)
GROUP BY f.seq, f.car_id
