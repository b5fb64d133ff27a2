-- How many lines do the stores sell in each half hour of the morning to households with few cars?
SELECT s_store_name, t_hour, t_minute >= 30 AS second_half, count(*) AS lines
FROM sales JOIN times USING (time_sk) JOIN stores USING (store_sk) JOIN households USING (hdemo_sk)
WHERE t_hour BETWEEN 8 AND 12 AND hd_vehicle_count <= hd_dep_count + 2 GROUP BY ALL
