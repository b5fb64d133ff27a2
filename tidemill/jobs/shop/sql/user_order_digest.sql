WITH counts AS (
    SELECT user_id, string_agg(currency || '=' || orders, ';' ORDER BY currency) AS listed
    FROM (SELECT user_id, currency, count(*) AS orders FROM shop_orders GROUP BY ALL)
    GROUP BY user_id
)
SELECT user_id,
       string_agg(product, ',' ORDER BY seq) AS product_list,
       first(product ORDER BY seq) FILTER (product IS NOT NULL) AS first_product,
       last(product ORDER BY seq) FILTER (product IS NOT NULL) AS last_product,
       coalesce(any_value(listed), '') AS currency_counts,
       first(seq ORDER BY amount DESC, seq) FILTER (amount IS NOT NULL) AS largest_seq
FROM shop_orders JOIN counts USING (user_id)
GROUP BY user_id
