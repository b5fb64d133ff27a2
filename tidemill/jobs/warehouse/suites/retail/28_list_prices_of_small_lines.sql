-- How many list prices, and which on average, occur in small cheap or couponed store lines?
SELECT floor((quantity - 1) / 5)::INT AS band, avg(list_price::DOUBLE) AS mean, count(DISTINCT list_price) AS prices
FROM sales
WHERE channel = 'store' AND quantity BETWEEN 1 AND 30 AND (list_price < 20 OR coupon_amt > 100 OR wholesale_cost < 25)
GROUP BY ALL
