WITH marked AS (
    SELECT *, coalesce(epoch_ms(ts) - epoch_ms(lag(ts) OVER (PARTITION BY account_id ORDER BY ts, seq)) > 3,
               true) AS opens
    FROM card_transactions
    WHERE account_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY account_id ORDER BY ts, seq) AS session_no FROM marked
)
SELECT account_id, min(ts) AS session_start, max(ts) + INTERVAL 3 MILLISECOND AS session_end,
       count(*) AS transaction_count, coalesce(sum(amount), 0) AS amount
FROM numbered
GROUP BY account_id, session_no
