-- How many lines does each store sell to large families in the evening?
SELECT s_store_name, count(*) AS lines
FROM sales JOIN times USING (time_sk) JOIN stores USING (store_sk) JOIN households USING (hdemo_sk)
WHERE t_hour >= 19 AND hd_dep_count >= 6 GROUP BY ALL
