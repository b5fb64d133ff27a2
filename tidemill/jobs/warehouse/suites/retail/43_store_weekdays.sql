-- What did each store take on each day of the week in 2000?
SELECT s_store_id, s_gmt_offset, d_day_name, sum(sales_price) AS takings
FROM sales JOIN days USING (date_sk) JOIN stores USING (store_sk) WHERE d_year = 2000 GROUP BY ALL
