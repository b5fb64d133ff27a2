-- Which ten items of each channel had the largest share of their pieces or value returned in 2001?
WITH back AS (SELECT channel, order_number, item_sk, return_quantity, return_amt FROM refunds), ratios AS (
    SELECT channel, item_sk, sum(return_quantity) / sum(quantity) AS pieces,
        (100 * sum(return_amt))::BIGINT / (100 * sum(net_paid))::BIGINT AS worth
    FROM sales JOIN days USING (date_sk) LEFT JOIN back USING (channel, order_number, item_sk)
    WHERE d_year = 2001 AND quantity > 0 AND net_paid > 0 GROUP BY ALL
)
SELECT * FROM (
    SELECT *, rank() OVER (PARTITION BY channel ORDER BY pieces DESC) AS by_pieces,
        rank() OVER (PARTITION BY channel ORDER BY worth DESC) AS by_worth
    FROM ratios WHERE pieces > 0 AND worth > 0
) ranked
WHERE least(by_pieces, by_worth) <= 10
