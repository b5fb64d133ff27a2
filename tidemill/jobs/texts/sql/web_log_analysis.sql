WITH lines AS (SELECT file_path, line_text, string_split(line_text, '|') AS f FROM file_lines)
SELECT DISTINCT f[2] AS url, try_cast(f[1] AS INT) AS page_rank, try_cast(f[3] AS INT) AS avg_seconds
FROM lines
WHERE file_path LIKE 'weblog/ranks/%' AND regexp_full_match(line_text, '[0-9]{1,9}\|[^|]*\|[0-9]{1,9}')
    AND page_rank > 40
  AND f[2] IN (
      SELECT f[1] FROM lines
      WHERE file_path LIKE 'weblog/documents/%' AND len(f) = 2 AND f[2] LIKE '%solvane%' AND f[2] LIKE '%trelmic%')
  AND f[2] NOT IN (SELECT f[2] FROM lines WHERE file_path LIKE 'weblog/visits/%' AND len(f) = 3 AND f[3] LIKE '2023-%')
