WITH pieces AS (
    SELECT *, split_part(url, '#', 1) AS address, split_part(address, '?', 1) AS base,
           CASE WHEN contains(base, '://') THEN substr(base, strpos(base, '://') + 3) END AS located,
           CASE WHEN contains(address, '?')
               THEN string_split(substr(address, strpos(address, '?') + 1), '&') END AS parameters
    FROM pages
), paged AS (
    SELECT *, substr([piece FOR piece IN parameters IF starts_with(piece, 'page=')][1], 6) AS page FROM pieces
)
SELECT page_id, lower(split_part(located, '/', 1)) AS host_name,
       substr(located, length(split_part(located, '/', 1)) + 1) AS url_path,
       CASE WHEN length(page) < 4 THEN lpad(page, 4, '0') ELSE page END AS page_param,
       to_base64(encode(url)) AS url_base64, ln(1 + length(html)) AS log_size
FROM paged
