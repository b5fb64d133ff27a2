SELECT currency, (row_number() OVER (PARTITION BY currency ORDER BY sum(amount) DESC, product))::INT AS rank_no,
       product,
       sum(amount)::BIGINT AS total_amount
FROM shop_orders
WHERE currency IS NOT NULL AND product IS NOT NULL AND amount IS NOT NULL
GROUP BY currency, product
QUALIFY rank_no <= 3
