SELECT o.seq, o.currency, r.valid_from, r.rate, o.amount::BIGINT * r.rate AS converted
FROM shop_orders o JOIN rates_history r ON o.currency = r.currency AND r.valid_from <= o.ts
QUALIFY row_number() OVER (PARTITION BY o.seq ORDER BY r.valid_from DESC, r.seq DESC) = 1
