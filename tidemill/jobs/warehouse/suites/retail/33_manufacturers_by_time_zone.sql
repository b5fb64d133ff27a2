-- What did each category's manufacturers take in May 1998 in each time zone, in all channels?
SELECT i_category, i_manufact_id, ca_gmt_offset, sum(ext_sales_price) AS takings
FROM sales JOIN days USING (date_sk) JOIN addresses USING (addr_sk) JOIN items USING (item_sk)
WHERE d_year = 1998 AND d_moy = 5 GROUP BY ALL
