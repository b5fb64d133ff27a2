WITH lives AS (
    SELECT account_id, count(*) AS changes, min(changed_at) FILTER (is_upsert) AS opened_at,
           CASE WHEN NOT arg_max(is_upsert, seq) THEN arg_max(changed_at, seq) END AS closed_at
    FROM account_changes
    GROUP BY account_id
)
SELECT account_id, count(seq) AS transaction_count, coalesce(changes, 0) AS change_count, opened_at, closed_at,
       count(ts) FILTER (opened_at IS NULL OR ts < opened_at OR ts > closed_at) AS outside_count
FROM card_transactions FULL JOIN lives USING (account_id)
WHERE account_id IS NOT NULL
GROUP BY account_id, changes, opened_at, closed_at
