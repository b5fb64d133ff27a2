WITH banned AS (
    SELECT nullif(regexp_extract(line_text, '^ERROR: <([^ <>]+) [^ <>]+>', 1), '') AS song
    FROM file_lines
    WHERE file_path LIKE 'music/mismatches/%'
)
SELECT listener, song, sum(play_count)::BIGINT AS plays
FROM song_plays ANTI JOIN banned USING (song)
WHERE listener IS NOT NULL AND song IS NOT NULL AND play_count IS NOT NULL
GROUP BY listener, song
QUALIFY row_number() OVER (PARTITION BY listener ORDER BY plays DESC, song) = 1 AND plays > 0
