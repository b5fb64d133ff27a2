WITH payments AS (
    SELECT seq, account_id, ts, amount::VARCHAR::DECIMAL(28, 2) AS cents
    FROM card_transactions
    WHERE account_id IS NOT NULL AND ts IS NOT NULL AND amount IS NOT NULL
)
SELECT seq,
       sum(cents) OVER (PARTITION BY account_id) AS account_total,
       sum(cents) OVER by_time AS running_total,
       sum(cents) OVER (by_row ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS remaining,
       sum(cents) OVER (by_row ROWS BETWEEN 2 PRECEDING AND 1 FOLLOWING) AS nearby,
       sum(cents) OVER (by_time RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING
           AND INTERVAL 10 MINUTE FOLLOWING) AS around_hour
FROM payments
WINDOW by_time AS (PARTITION BY account_id ORDER BY ts), by_row AS (PARTITION BY account_id ORDER BY ts, seq)
