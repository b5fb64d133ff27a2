WITH changes AS (
    SELECT seq, appended_at, try(decode(msg_key)) AS rule_name, string_split(try(decode(payload)), ',') AS fields
    FROM topic_records
    WHERE topic = 'price_rules' AND (payload IS NULL OR regexp_full_match(try(decode(payload)), '[^,]+,[0-9]{1,9}'))
)
SELECT e.seq, rule_name, try_cast(fields[2] AS INT) AS min_price
FROM site_events e JOIN changes c ON c.appended_at <= e.ts
WHERE rule_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY e.seq, rule_name ORDER BY c.appended_at DESC, c.seq DESC) = 1
    AND fields[1] = event_name AND min_price <= price
