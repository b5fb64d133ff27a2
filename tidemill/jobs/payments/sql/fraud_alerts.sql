SELECT seq, account_id, ts, amount, lag(seq) OVER arrival AS small_seq
FROM card_transactions
WHERE account_id IS NOT NULL AND ts IS NOT NULL AND amount IS NOT NULL
WINDOW arrival AS (PARTITION BY account_id ORDER BY seq)
QUALIFY amount > 500 AND lag(amount) OVER arrival < 1 AND epoch_ms(ts) - epoch_ms(lag(ts) OVER arrival) < 60000
