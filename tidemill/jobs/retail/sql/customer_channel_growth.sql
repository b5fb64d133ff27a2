WITH yearly AS (
    SELECT customer_sk, channel, date_dim.d_year,
        (100 * sum(ext_list_price - ext_wholesale_cost - ext_discount_amt + ext_sales_price))::BIGINT AS cents
    FROM retail_lines JOIN retail_dimensions ON kind = 'date_dim' AND dim_sk = sold_date_sk
    WHERE NOT is_return
    GROUP BY ALL
), growths AS (
    SELECT customer_sk,
        max(later.cents / earlier.cents) FILTER (channel = 'store') AS store_growth,
        max(later.cents / earlier.cents) FILTER (channel = 'catalog') AS catalog_growth,
        max(later.cents / earlier.cents) FILTER (channel = 'web') AS web_growth
    FROM yearly earlier JOIN yearly later USING (customer_sk, channel)
    WHERE earlier.d_year = 2001 AND later.d_year = 2002 AND earlier.cents > 0
    GROUP BY customer_sk
)
SELECT dim_sk AS c_customer_sk, customer.c_customer_id, customer.c_first_name, customer.c_last_name,
    customer.c_preferred_cust_flag, store_growth, catalog_growth, web_growth
FROM growths JOIN retail_dimensions ON kind = 'customer' AND dim_sk = customer_sk
WHERE catalog_growth > store_growth AND catalog_growth > web_growth
