SELECT seq,
       floor(credit_limit)::BIGINT AS limit_floor,
       ceil(credit_limit)::BIGINT AS limit_ceil,
       (sign(credit_limit) * (((abs(credit_limit) * 100)::BIGINT + 6) // 12) * 0.01)::DECIMAL(12, 2) AS monthly,
       (credit_limit * 100)::BIGINT // 25000 AS blocks,
       abs(credit_limit - 5000)::DECIMAL(13, 2) AS distance_5000,
       CASE WHEN regexp_full_match(address.zip, ' *[+-]?[0-9]+ *') THEN try_cast(address.zip AS INT) END AS zip_number,
       CASE WHEN tier IN ('gold', 'business') THEN 'premium' WHEN coalesce(tier, '') = '' THEN 'unknown'
           ELSE 'standard' END AS tier_class
FROM account_changes
WHERE is_upsert
