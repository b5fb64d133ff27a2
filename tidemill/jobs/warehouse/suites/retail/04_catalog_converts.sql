-- Whose margin grew most by catalog, of the channels they used in two successive years?
WITH yearly AS (
    SELECT customer_sk, channel, d_year, sum(ext_sales_price - ext_wholesale_cost) AS margin
    FROM sales JOIN days USING (date_sk) GROUP BY ALL
), growth AS (
    SELECT customer_sk, channel, b.d_year, b.margin::DOUBLE / a.margin AS factor
    FROM yearly a JOIN yearly b USING (customer_sk, channel) WHERE b.d_year = a.d_year + 1 AND a.margin > 0
)
SELECT customer_sk, d_year FROM growth GROUP BY ALL
HAVING max(factor) FILTER (WHERE channel = 'catalog') > max(factor) FILTER (WHERE channel <> 'catalog')
