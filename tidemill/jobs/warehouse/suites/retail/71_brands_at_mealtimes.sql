-- Which brands sold at which hour of breakfast and dinner in November 1999, in all channels?
SELECT i_brand, t_hour, sum(ext_sales_price) AS takings
FROM sales JOIN days USING (date_sk) JOIN times USING (time_sk) JOIN items USING (item_sk)
WHERE d_year = 1999 AND d_moy = 11 AND t_meal_time IN ('breakfast', 'dinner') GROUP BY ALL
