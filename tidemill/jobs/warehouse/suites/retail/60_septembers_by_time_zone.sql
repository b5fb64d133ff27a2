-- What did each category take in each September in each time zone, in all channels?
SELECT i_category, d_year, ca_gmt_offset, sum(ext_sales_price) AS takings
FROM sales JOIN days USING (date_sk) JOIN addresses USING (addr_sk) JOIN items USING (item_sk)
WHERE d_moy = 9 GROUP BY ALL
