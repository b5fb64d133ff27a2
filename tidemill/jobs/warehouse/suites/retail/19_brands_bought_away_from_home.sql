-- Which brands did customers buy in November 1998 in stores outside their postal code?
SELECT i_manager_id, i_brand, i_manufact, sum(ext_sales_price) AS takings
FROM sales JOIN days USING (date_sk) JOIN stores USING (store_sk) JOIN items USING (item_sk)
JOIN shoppers USING (customer_sk)
WHERE d_year = 1998 AND d_moy = 11 AND ca_zip <> s_zip GROUP BY ALL
