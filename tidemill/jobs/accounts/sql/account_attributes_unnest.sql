WITH pieces AS (
    SELECT seq, unnest(string_split(prefs, ';')) AS piece, generate_subscripts(string_split(prefs, ';'), 1) AS place
    FROM account_changes
), attributes AS (
    SELECT seq, 'tag' AS attr_kind, generate_subscripts(tags, 1)::VARCHAR AS attr_name, unnest(tags) AS attr_value
    FROM account_changes
    UNION ALL
    SELECT seq, 'pref', split_part(piece, '=', 1),
           CASE WHEN contains(piece, '=') THEN substr(piece, strpos(piece, '=') + 1) END
    FROM pieces
    WHERE piece <> ''
    QUALIFY row_number() OVER (PARTITION BY seq, split_part(piece, '=', 1) ORDER BY place DESC) = 1
)
SELECT * FROM attributes
UNION ALL
SELECT seq, 'none', '', NULL FROM account_changes ANTI JOIN attributes USING (seq)
