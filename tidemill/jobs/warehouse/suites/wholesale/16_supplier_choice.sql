-- How many suppliers without debts have delivered parts of each brand, type and a few sizes?
SELECT p_brand, p_type, p_size, count(DISTINCT l_suppkey) AS suppliers
FROM lineitem JOIN part ON p_partkey = l_partkey
WHERE p_size IN (3, 9, 14, 19) AND p_type NOT LIKE 'MEDIUM%'
  AND NOT EXISTS (SELECT 1 FROM supplier WHERE s_suppkey = l_suppkey AND s_acctbal < 0)
GROUP BY ALL
