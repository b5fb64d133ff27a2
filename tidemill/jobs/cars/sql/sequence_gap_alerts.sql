SELECT seq, car_id, lag(reading_no, 1, 0) OVER (PARTITION BY car_id ORDER BY seq) AS previous_no, reading_no,
       reading_no::HUGEINT - previous_no > 1 AS skipped_ahead
FROM car_readings
QUALIFY reading_no::HUGEINT - previous_no <> 1
