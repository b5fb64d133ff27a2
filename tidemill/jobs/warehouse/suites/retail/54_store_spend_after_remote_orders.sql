-- How much did the remote buyers of December 1998 then spend in stores, in bands?
SELECT floor(spent / 500)::INT AS band, count(*) AS customers
FROM (
    SELECT customer_sk, sum(ext_sales_price) FILTER (WHERE channel = 'store' AND d_year = 1999) AS spent
    FROM sales JOIN days USING (date_sk) WHERE d_month_seq BETWEEN 1187 AND 1190 AND customer_sk IS NOT NULL
    GROUP BY ALL HAVING bool_or(channel <> 'store' AND d_year = 1998)
) followed
WHERE spent IS NOT NULL GROUP BY ALL
