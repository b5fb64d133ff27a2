-- What does a profitable store line look like for three segments, each with its own price range?
SELECT count(*) AS lines, avg(quantity) AS pieces, avg(ext_sales_price::DOUBLE) AS paid, sum(ext_wholesale_cost) AS cost
FROM sales JOIN profiles USING (cdemo_sk) JOIN households USING (hdemo_sk)
JOIN (VALUES ('M', 100, 150), ('S', 50, 100), ('W', 0, 50)) segments(cd_marital_status, low, high)
    USING (cd_marital_status)
WHERE channel = 'store' AND sales_price BETWEEN low AND high AND hd_dep_count > 0 AND net_profit > 0
