-- Which brands kept over a tenth fewer pieces sold in 2002 than in 2001, net of returns?
WITH back AS (SELECT channel, order_number, item_sk, sum(return_quantity) AS pieces FROM refunds GROUP BY ALL)
SELECT i_category, i_brand_id, sum(quantity - coalesce(pieces, 0)) FILTER (WHERE d_year = 2001) AS earlier,
    sum(quantity - coalesce(pieces, 0)) FILTER (WHERE d_year = 2002) AS later
FROM sales JOIN days USING (date_sk) JOIN items USING (item_sk) LEFT JOIN back USING (channel, order_number, item_sk)
WHERE d_year IN (2001, 2002) GROUP BY ALL HAVING 10 * later < 9 * earlier
