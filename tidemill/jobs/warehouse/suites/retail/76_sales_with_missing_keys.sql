-- How much was sold without a store, a recipient or a shipping address on record?
SELECT channel, d_year, d_qoy, i_category, count(*) AS lines, sum(ext_sales_price) AS takings
FROM sales JOIN days USING (date_sk) JOIN items USING (item_sk)
WHERE CASE channel WHEN 'store' THEN store_sk WHEN 'web' THEN ship_customer_sk ELSE ship_addr_sk END IS NULL
GROUP BY ALL
