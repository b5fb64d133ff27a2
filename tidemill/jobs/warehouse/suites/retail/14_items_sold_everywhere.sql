-- What do the brands that sell in every channel take in November, where that beats the mean line?
WITH valued AS (
    SELECT channel, i_brand_id, d_moy, quantity * list_price AS worth
    FROM sales JOIN days USING (date_sk) JOIN items USING (item_sk) WHERE d_year BETWEEN 1999 AND 2001
)
SELECT channel, i_brand_id, sum(worth) AS takings, count(*) AS lines FROM valued
WHERE d_moy = 11 AND i_brand_id IN (SELECT i_brand_id FROM valued GROUP BY ALL HAVING count(DISTINCT channel) = 3)
GROUP BY ALL HAVING takings > (SELECT avg(worth::DOUBLE) FROM valued)
