SELECT c_custkey, (row_number() OVER (PARTITION BY c_custkey ORDER BY o_totalprice DESC, o_orderkey))::INT AS rank_no,
       o_orderkey, o_totalprice
FROM orders JOIN customer ON o_custkey = c_custkey
WHERE o_totalprice IS NOT NULL
QUALIFY rank_no <= CASE WHEN c_acctbal > 5000 THEN 5 ELSE 2 END
