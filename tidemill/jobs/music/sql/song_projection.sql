WITH totals AS (
    SELECT listener, song, sum(play_count) AS plays FROM song_plays WHERE play_count IS NOT NULL GROUP BY ALL
)
SELECT a.song AS song_a, b.song AS song_b, count(*) AS shared_listeners, min(a.listener) AS first_listener,
       sum(a.plays)::BIGINT AS plays_a, sum(b.plays)::BIGINT AS plays_b
FROM totals a JOIN totals b ON a.listener = b.listener AND a.song < b.song
GROUP BY a.song, b.song
