SELECT c_count, count(*) AS custdist
FROM (
    SELECT count(o_orderkey) AS c_count
    FROM customer LEFT JOIN orders ON c_custkey = o_custkey AND o_orderpriority NOT LIKE '%NOT%SPECIFIED%'
    GROUP BY c_custkey
)
GROUP BY c_count
