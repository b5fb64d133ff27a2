SELECT strftime(arrived_at, '%Y-%m-%d--%H') AS bucket_name, count(*) AS row_count, count(DISTINCT seq) AS distinct_seqs,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM card_transactions
GROUP BY ALL
