-- Per band of twenty pieces: the mean discount where it is busy, and otherwise the mean payment.
SELECT floor((quantity - 1) / 20)::INT AS band,
    CASE WHEN count(*) > 400 THEN avg(ext_discount_amt::DOUBLE) ELSE avg(net_paid::DOUBLE) END AS typical
FROM sales WHERE channel = 'store' AND quantity BETWEEN 1 AND 100 GROUP BY ALL
