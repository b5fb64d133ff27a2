-- What did each manager's brands take in stores in November 1999?
SELECT i_manager_id, i_brand, sum(ext_sales_price) AS takings
FROM sales JOIN days USING (date_sk) JOIN items USING (item_sk)
WHERE channel = 'store' AND d_year = 1999 AND d_moy = 11 GROUP BY ALL
