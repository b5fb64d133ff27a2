-- On which days of 2000 had an item taken more on the web than in stores so far?
SELECT * FROM (
    SELECT item_sk, d_date, sum(online) OVER so_far AS online, sum(in_store) OVER so_far AS in_store
    FROM (
        SELECT item_sk, d_date, sum(sales_price) FILTER (WHERE channel = 'web') AS online,
            sum(sales_price) FILTER (WHERE channel = 'store') AS in_store
        FROM sales JOIN days USING (date_sk) WHERE d_year = 2000 AND channel <> 'catalog' GROUP BY ALL
    ) daily
    WINDOW so_far AS (PARTITION BY item_sk ORDER BY d_date)
) running
WHERE online > in_store
