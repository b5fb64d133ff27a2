-- In which months of 1999 was a category at a call centre a tenth off its mean?
SELECT * FROM (
    SELECT *, avg(takings::DOUBLE) OVER (PARTITION BY i_category, cc_name, d_year) AS mean,
        lag(takings) OVER by_month AS month_before, lead(takings) OVER by_month AS month_after
    FROM (
        SELECT i_category, cc_name, d_year, d_moy, sum(sales_price) AS takings
        FROM sales JOIN days USING (date_sk) JOIN items USING (item_sk) JOIN call_centers USING (call_center_sk)
        WHERE d_month_seq BETWEEN 1187 AND 1200 GROUP BY ALL
    ) monthly
    WINDOW by_month AS (PARTITION BY i_category, cc_name ORDER BY d_year, d_moy)
) compared
WHERE d_year = 1999 AND abs(takings - mean) > 0.1 * mean
