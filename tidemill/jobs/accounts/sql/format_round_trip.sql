SELECT unnest(['csv', 'json', 'orc', 'parquet']) AS file_format, seq, is_upsert, changed_at, tier, credit_limit,
       address.street AS street, len(tags)::INT AS tag_count
FROM account_changes
