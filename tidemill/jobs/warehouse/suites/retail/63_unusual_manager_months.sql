-- In which months of 2000 was a manager a tenth off their mean in stores?
SELECT * FROM (
    SELECT i_manager_id, d_moy, sum(sales_price) AS takings,
        avg(sum(sales_price)::DOUBLE) OVER (PARTITION BY i_manager_id) AS mean
    FROM sales JOIN days USING (date_sk) JOIN items USING (item_sk)
    WHERE channel = 'store' AND d_year = 2000 GROUP BY i_manager_id, d_moy
) monthly
WHERE abs(takings - mean) > 0.1 * mean
