WITH windows AS (
    SELECT car_id, date_trunc('minute', ts) AS window_start, list(speed::DOUBLE ORDER BY seq DESC) AS newest_first
    FROM car_readings
    WHERE speed IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT car_id, window_start, list_median(newest_first) AS median_speed, list_avg(newest_first[:5]) AS recent_mean,
       len([speed FOR speed IN newest_first IF abs(speed - newest_first[1]) < 10]) AS near_count
FROM windows
