-- In which counties and quarters did web sales grow faster than store sales?
WITH quarterly AS (
    SELECT ca_county, 4 * d_year + d_qoy AS quarter_no, sum(ext_sales_price) FILTER (WHERE channel = 'web') AS online,
        sum(ext_sales_price) FILTER (WHERE channel = 'store') AS in_store
    FROM sales JOIN days USING (date_sk) JOIN addresses USING (addr_sk) GROUP BY ALL
)
SELECT ca_county, b.quarter_no, b.online::DOUBLE / a.online AS web_growth
FROM quarterly a JOIN quarterly b USING (ca_county)
WHERE b.quarter_no = a.quarter_no + 1 AND a.online > 0 AND a.in_store > 0
  AND b.online * a.in_store > b.in_store * a.online
