-- How many pairs of customer and item met in 2000 in stores only, by catalog only, or in both?
SELECT in_store, by_catalog, count(*) AS pairs
FROM (
    SELECT customer_sk, item_sk, bool_or(channel = 'store') AS in_store, bool_or(channel = 'catalog') AS by_catalog
    FROM sales JOIN days USING (date_sk) WHERE d_year = 2000 AND channel <> 'web' AND customer_sk IS NOT NULL
    GROUP BY ALL
) met
GROUP BY ALL
