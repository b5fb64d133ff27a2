-- How do a store's takings in a week compare with those 52 weeks later?
WITH weekly AS (
    SELECT store_sk, d_week_seq, sum(sales_price) AS takings FROM sales JOIN days USING (date_sk)
    WHERE channel = 'store' GROUP BY ALL
)
SELECT s_store_name, a.d_week_seq, a.takings::DOUBLE / nullif(b.takings, 0) AS ratio
FROM weekly a JOIN weekly b USING (store_sk) JOIN stores USING (store_sk) WHERE b.d_week_seq = a.d_week_seq + 52
