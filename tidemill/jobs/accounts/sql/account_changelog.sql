SELECT seq, -1 AS change_sign, account_id, lag(tier) OVER arrival AS tier,
       lag(credit_limit) OVER arrival AS credit_limit
FROM account_changes
WINDOW arrival AS (PARTITION BY account_id ORDER BY seq)
QUALIFY lag(is_upsert) OVER arrival
UNION ALL
SELECT seq, 1, account_id, tier, credit_limit FROM account_changes WHERE is_upsert
