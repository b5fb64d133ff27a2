SELECT account_id, date_trunc('hour', ts) AS hour_start, sum(amount) AS amount
FROM card_transactions
WHERE account_id IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
