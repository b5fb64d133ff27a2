WITH periods AS (
    SELECT *, coalesce(lead(valid_from) OVER (PARTITION BY currency ORDER BY valid_from, seq),
               'infinity') AS valid_until
    FROM rates_history
)
SELECT p.seq AS rate_seq, p.currency AS rate_currency, rate, count(*) AS order_count,
       count(*) FILTER (o.currency = p.currency) AS own_currency_count
FROM periods p JOIN shop_orders o ON o.ts >= valid_from AND o.ts < valid_until
GROUP BY ALL
