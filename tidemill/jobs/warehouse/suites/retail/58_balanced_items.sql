-- Which items took about as much in each of the three channels in a year?
SELECT item_sk, d_year, avg(takings::DOUBLE) AS mean
FROM (
    SELECT item_sk, d_year, channel, sum(ext_sales_price) AS takings FROM sales JOIN days USING (date_sk) GROUP BY ALL
) per_channel
GROUP BY ALL HAVING count(takings) = 3 AND 2 * max(takings) <= 3 * min(takings)
