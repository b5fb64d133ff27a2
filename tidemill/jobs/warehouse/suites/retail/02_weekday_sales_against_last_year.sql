-- How do remote sales on each weekday compare with those 53 weeks later?
WITH daily AS (
    SELECT d_year, d_week_seq, d_dow, sum(ext_sales_price) AS takings FROM sales JOIN days USING (date_sk)
    WHERE channel <> 'store' AND d_year IN (2001, 2002) GROUP BY ALL
)
SELECT a.d_week_seq, d_dow, a.takings::DOUBLE / nullif(b.takings, 0) AS ratio
FROM daily a JOIN daily b USING (d_dow)
WHERE a.d_year = 2001 AND b.d_year = 2002 AND b.d_week_seq = a.d_week_seq + 53
