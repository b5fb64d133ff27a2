SELECT (row_number() OVER (ORDER BY amount DESC, seq))::INT AS place_no, seq, account_id, amount
FROM card_transactions
WHERE amount IS NOT NULL
QUALIFY place_no BETWEEN 101 AND 200
