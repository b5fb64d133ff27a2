WITH lines AS (
    SELECT retail_lines.*, date_dim.d_moy
    FROM retail_lines
    JOIN retail_dimensions ON kind = 'date_dim' AND dim_sk = if(is_return, returned_date_sk, sold_date_sk)
    WHERE date_dim.d_year = 2001 AND date_dim.d_moy BETWEEN 4 AND 10
)
SELECT i.item.i_item_id, i.item.i_item_desc, s.store.s_store_id, s.store.s_store_name,
    sum(bought.net_profit)::DECIMAL(28, 2) AS store_sales_profit,
    sum(back.net_loss)::DECIMAL(28, 2) AS store_returns_loss,
    sum(ordered.net_profit)::DECIMAL(28, 2) AS catalog_sales_profit
FROM (FROM lines WHERE channel = 'store' AND NOT is_return AND d_moy = 4) bought
JOIN (FROM lines WHERE channel = 'store' AND is_return) back USING (customer_sk, item_sk, order_number)
JOIN (FROM lines WHERE channel = 'catalog' AND NOT is_return) ordered USING (customer_sk, item_sk)
JOIN retail_dimensions i ON i.kind = 'item' AND i.dim_sk = item_sk
JOIN retail_dimensions s ON s.kind = 'store' AND s.dim_sk = bought.store_sk
GROUP BY ALL
