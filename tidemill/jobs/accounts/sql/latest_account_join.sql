WITH versions AS (
    SELECT * FROM account_changes QUALIFY row_number() OVER (PARTITION BY account_id, changed_at ORDER BY seq DESC) = 1
), joined AS MATERIALIZED (
    SELECT t.seq, t.account_id, v.seq AS change_seq, v.tier, v.credit_limit, v.is_upsert
    FROM card_transactions t ASOF JOIN versions v ON t.account_id = v.account_id AND t.arrived_at >= v.changed_at
)
SELECT * EXCLUDE (is_upsert) FROM joined WHERE is_upsert
