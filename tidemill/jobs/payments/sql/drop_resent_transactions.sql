SELECT seq, account_id, ts, amount, arrived_at
FROM card_transactions
QUALIFY row_number() OVER (PARTITION BY account_id, ts, amount ORDER BY seq) = 1
