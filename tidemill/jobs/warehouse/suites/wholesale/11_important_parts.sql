-- Which parts bring African suppliers more than twice what an average part does?
WITH supplied AS (
    SELECT l_partkey, sum(l_extendedprice) AS worth
    FROM lineitem
    JOIN supplier ON s_suppkey = l_suppkey
    JOIN nation ON n_nationkey = s_nationkey
    JOIN region ON r_regionkey = n_regionkey AND r_name = 'AFRICA'
    GROUP BY ALL
)
SELECT l_partkey, worth FROM supplied WHERE worth > (SELECT 2 * avg(worth) FROM supplied)
