SELECT account_id, seq AS last_seq, changed_at, tier, credit_limit, address.city AS city, address.zip AS zip
FROM account_changes
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY seq DESC) = 1 AND is_upsert
