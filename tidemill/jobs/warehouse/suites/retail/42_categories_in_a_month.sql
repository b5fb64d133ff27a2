-- What did each manager's categories take in stores in November 2000?
SELECT i_manager_id, i_category, sum(ext_sales_price) AS takings
FROM sales JOIN days USING (date_sk) JOIN items USING (item_sk)
WHERE channel = 'store' AND d_year = 2000 AND d_moy = 11 GROUP BY ALL
