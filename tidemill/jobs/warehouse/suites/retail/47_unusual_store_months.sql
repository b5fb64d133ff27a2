-- In which months of 1999 was a brand in a store a tenth off its mean, and what came around them?
SELECT * FROM (
    SELECT *, avg(takings::DOUBLE) OVER (PARTITION BY i_brand, store_sk, d_year) AS mean,
        lag(takings) OVER by_month AS month_before, lead(takings) OVER by_month AS month_after
    FROM (
        SELECT i_brand, store_sk, d_year, d_moy, sum(sales_price) AS takings
        FROM sales JOIN days USING (date_sk) JOIN items USING (item_sk)
        WHERE channel = 'store' AND d_month_seq BETWEEN 1187 AND 1200 GROUP BY ALL
    ) monthly
    WINDOW by_month AS (PARTITION BY i_brand, store_sk ORDER BY d_year, d_moy)
) compared
WHERE d_year = 1999 AND abs(takings - mean) > 0.1 * mean
