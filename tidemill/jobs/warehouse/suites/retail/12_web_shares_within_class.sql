-- What share of its class did each item take on the web in the spring of 1999?
SELECT *, takings::DOUBLE / nullif(sum(takings) OVER (PARTITION BY i_class), 0) AS part_of_class
FROM (
    SELECT i_class, i_item_id, sum(ext_sales_price) AS takings
    FROM sales JOIN days USING (date_sk) JOIN items USING (item_sk)
    WHERE channel = 'web' AND d_year = 1999 AND d_moy BETWEEN 3 AND 5 GROUP BY ALL
) per_item
