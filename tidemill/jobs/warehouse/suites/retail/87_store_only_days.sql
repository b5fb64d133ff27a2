-- On how many occasions in 2000 did a customer use a store and no other channel that day?
WITH visits AS (
    SELECT customer_sk, d_date, channel FROM sales JOIN days USING (date_sk)
    WHERE d_year = 2000 AND customer_sk IS NOT NULL
)
SELECT count(*) AS occasions
FROM (
    SELECT customer_sk, d_date FROM visits WHERE channel = 'store'
    EXCEPT SELECT customer_sk, d_date FROM visits WHERE channel <> 'store'
) only_store
