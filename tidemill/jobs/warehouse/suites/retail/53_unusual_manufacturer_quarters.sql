-- In which quarters of 2000 was a manufacturer a tenth off its mean in stores?
SELECT * FROM (
    SELECT i_manufact_id, d_qoy, sum(sales_price) AS takings,
        avg(sum(sales_price)::DOUBLE) OVER (PARTITION BY i_manufact_id) AS mean
    FROM sales JOIN days USING (date_sk) JOIN items USING (item_sk)
    WHERE channel = 'store' AND d_year = 2000 GROUP BY i_manufact_id, d_qoy
) quarterly
WHERE abs(takings - mean) > 0.1 * mean
