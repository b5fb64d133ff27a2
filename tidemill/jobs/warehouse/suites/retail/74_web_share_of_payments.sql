-- Whose web share of their web and store payments rose from one year to the next?
SELECT * FROM (
    SELECT *, lag(online) OVER by_year AS online_before, lag(paid) OVER by_year AS paid_before
    FROM (
        SELECT customer_sk, d_year, sum(net_paid) FILTER (WHERE channel = 'web') AS online, sum(net_paid) AS paid
        FROM sales JOIN days USING (date_sk) WHERE channel <> 'catalog' AND customer_sk IS NOT NULL AND d_year > 1997
        GROUP BY ALL
    ) yearly
    WINDOW by_year AS (PARTITION BY customer_sk ORDER BY d_year)
) compared
WHERE online * paid_before > online_before * paid
