SELECT amount, count(*) AS row_count, count(*) FILTER (coalesce(product, '') = '') AS missing_products,
       sum(('0x' || md5(concat(channel, '|', product, '|', currency))[:8])::BIGINT)::DECIMAL(38, 0) AS checksum
FROM shop_orders
GROUP BY amount
