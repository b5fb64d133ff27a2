-- How many pieces did each segment buy profitably in stores in 2000, by state?
SELECT ca_state, cd_marital_status, cd_education_status, sum(quantity) AS pieces
FROM sales JOIN days USING (date_sk) JOIN profiles USING (cdemo_sk) JOIN addresses USING (addr_sk)
WHERE channel = 'store' AND d_year = 2000 AND net_profit BETWEEN 0 AND 3000 AND sales_price >= 50 GROUP BY ALL
