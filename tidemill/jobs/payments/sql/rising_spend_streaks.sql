WITH marked AS (
    SELECT *, coalesce(amount <= lag(amount) OVER (PARTITION BY account_id ORDER BY ts, seq), true) AS opens
    FROM card_transactions
    WHERE account_id IS NOT NULL AND ts IS NOT NULL AND amount IS NOT NULL
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY account_id ORDER BY ts, seq) AS streak_no FROM marked
)
SELECT arg_min(seq, amount) AS first_seq, arg_max(seq, amount) AS last_seq, account_id,
       count(*)::INT AS streak_length, max(amount) - min(amount) AS rise
FROM numbered
GROUP BY account_id, streak_no
HAVING count(*) >= 4
