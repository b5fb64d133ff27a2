WITH preferences AS (
    SELECT seq, list(piece ORDER BY piece) AS entries
    FROM (
        SELECT seq, arg_max(piece, place) AS piece
        FROM (
            SELECT seq, unnest(string_split(prefs, ';')) AS piece,
                   generate_subscripts(string_split(prefs, ';'), 1) AS place
            FROM account_changes
        )
        WHERE piece <> ''
        GROUP BY seq, split_part(piece, '=', 1)
    )
    GROUP BY seq
), changes AS (
    SELECT *, CASE WHEN prefs IS NOT NULL THEN coalesce(entries, []) END AS settings
    FROM account_changes LEFT JOIN preferences USING (seq)
)
SELECT seq, account_id, concat_ws(',',
           CASE WHEN tier IS DISTINCT FROM lag(tier) OVER arrival THEN 'tier' END,
           CASE WHEN credit_limit IS DISTINCT FROM lag(credit_limit) OVER arrival THEN 'credit_limit' END,
           CASE WHEN address.num IS DISTINCT FROM lag(address.num) OVER arrival THEN 'address_num' END,
           CASE WHEN address.street IS DISTINCT FROM lag(address.street) OVER arrival THEN 'address_street' END,
           CASE WHEN address.city IS DISTINCT FROM lag(address.city) OVER arrival THEN 'address_city' END,
           CASE WHEN address.province IS DISTINCT FROM lag(address.province) OVER arrival THEN 'address_province' END,
           CASE WHEN address.zip IS DISTINCT FROM lag(address.zip) OVER arrival THEN 'address_zip' END,
           CASE WHEN tags IS DISTINCT FROM lag(tags) OVER arrival THEN 'tags' END,
           CASE WHEN settings IS DISTINCT FROM lag(settings) OVER arrival THEN 'prefs' END
       ) AS changed_fields
FROM changes
WINDOW arrival AS (PARTITION BY account_id ORDER BY seq)
QUALIFY is_upsert AND lag(is_upsert) OVER arrival
