-- How many customers used all three channels within one month?
WITH visits AS (SELECT customer_sk, d_month_seq, channel FROM sales JOIN days USING (date_sk))
SELECT count(DISTINCT customer_sk) AS customers
FROM (
    SELECT customer_sk, d_month_seq FROM visits WHERE channel = 'store'
    INTERSECT SELECT customer_sk, d_month_seq FROM visits WHERE channel = 'catalog'
    INTERSECT SELECT customer_sk, d_month_seq FROM visits WHERE channel = 'web'
) everywhere
