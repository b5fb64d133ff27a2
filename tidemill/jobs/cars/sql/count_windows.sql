WITH readings AS (
    SELECT car_id, seq, row_number() OVER arrival AS place,
           (sum(speed) OVER (arrival ROWS 9 PRECEDING))::BIGINT AS sum_of_ten,
           max(speed) OVER (arrival ROWS 9 PRECEDING) AS max_of_ten,
           (sum(speed) OVER arrival)::BIGINT AS sum_of_all, max(speed) OVER arrival AS max_of_all
    FROM car_readings
    WINDOW arrival AS (PARTITION BY car_id ORDER BY seq)
)
SELECT 'tumble' AS window_kind, car_id, place // 10 - 1 AS window_no, seq AS last_seq, sum_of_ten AS speed_sum,
       max_of_ten AS max_speed
FROM readings
WHERE place % 10 = 0
UNION ALL SELECT 'slide', car_id, (place - 10) // 4, seq, sum_of_ten, max_of_ten FROM readings
WHERE place >= 10 AND place % 4 = 2
UNION ALL SELECT 'growing', car_id, place // 25 - 1, seq, sum_of_all, max_of_all FROM readings WHERE place % 25 = 0
