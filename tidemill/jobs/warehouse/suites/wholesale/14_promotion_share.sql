-- Which percentage of one month's revenue came from promoted parts?
SELECT 100 * sum(revenue) FILTER (WHERE p_type LIKE 'PROMO%') / nullif(sum(revenue), 0) AS promoted_percent
FROM (SELECT *, l_extendedprice * (1 - l_discount) AS revenue FROM lineitem) lines JOIN part ON p_partkey = l_partkey
WHERE l_shipdate >= DATE '1995-09-01' AND l_shipdate < DATE '1995-10-01'
