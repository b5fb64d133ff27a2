SELECT seq, account_id,
       max(amount) OVER so_far AS max_amount,
       (min({'amount': -amount, 'seq': seq}) OVER so_far).seq AS max_seq,
       min(amount) OVER so_far AS min_amount,
       (max({'amount': -amount, 'seq': seq}) OVER so_far).seq AS min_seq,
       min(seq) OVER so_far AS first_seq
FROM card_transactions
WHERE account_id IS NOT NULL AND amount IS NOT NULL
WINDOW so_far AS (PARTITION BY account_id ORDER BY seq)
