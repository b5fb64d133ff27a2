-- How do women order by catalog, by country, state and county?
SELECT ca_country, ca_state, ca_county, avg(quantity) AS pieces, avg(coupon_amt::DOUBLE) AS coupons,
    avg(c_birth_year) AS born
FROM sales JOIN shoppers USING (customer_sk)
WHERE channel = 'catalog' AND cd_gender = 'F' GROUP BY ROLLUP (ca_country, ca_state, ca_county) HAVING count(*) > 0
