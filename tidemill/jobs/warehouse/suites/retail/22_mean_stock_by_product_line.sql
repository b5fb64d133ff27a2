-- What was the mean stock in 2000, by category, class, brand and product?
SELECT i_category, i_class, i_brand, i_product_name, avg(on_hand) AS mean_stock
FROM stock JOIN days USING (date_sk) JOIN items USING (item_sk)
WHERE d_year = 2000 GROUP BY ROLLUP (i_category, i_class, i_brand, i_product_name) HAVING count(*) > 0
