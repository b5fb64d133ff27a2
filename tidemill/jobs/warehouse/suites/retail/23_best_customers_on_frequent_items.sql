-- What do the best store customers spend remotely on items that sell several times a day?
WITH spenders AS (
    SELECT customer_sk, sum(quantity * sales_price) AS spent FROM sales
    WHERE channel = 'store' AND customer_sk IS NOT NULL GROUP BY ALL
)
SELECT customer_sk, sum(quantity * list_price) AS remote_spend FROM sales
WHERE channel <> 'store'
  AND item_sk IN (SELECT item_sk FROM sales WHERE channel = 'store' GROUP BY item_sk, date_sk HAVING count(*) > 1)
  AND customer_sk IN (SELECT customer_sk FROM spenders WHERE 2 * spent > (SELECT max(spent) FROM spenders))
GROUP BY ALL
