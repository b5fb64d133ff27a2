SELECT account_id, count(*) FILTER (arrived_at < TIMESTAMP '2024-03-08') AS seeded_count, count(*) AS total_count,
       coalesce(sum(amount), 0) AS total_amount, max(seq) AS last_seq
FROM card_transactions
WHERE account_id IS NOT NULL
GROUP BY account_id
