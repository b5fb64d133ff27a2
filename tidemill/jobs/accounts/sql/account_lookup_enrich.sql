WITH live AS (
    SELECT * FROM account_changes QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY seq DESC) = 1
               AND is_upsert
)
SELECT t.seq, t.account_id, a.seq IS NOT NULL AS is_known, a.tier, a.address.city AS city
FROM card_transactions t LEFT JOIN live a ON t.account_id = a.account_id
