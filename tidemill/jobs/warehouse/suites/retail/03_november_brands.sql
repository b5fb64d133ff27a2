-- What did each manufacturer's brands take in stores in every November?
SELECT i_manufact_id, d_year, i_brand, sum(ext_sales_price) AS takings
FROM sales JOIN days USING (date_sk) JOIN items USING (item_sk)
WHERE channel = 'store' AND d_moy = 11 GROUP BY ALL
