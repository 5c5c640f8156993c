-- Song pairs in at least 20 of the same (known user, app session) sets.
WITH s AS (SELECT DISTINCT TRY_CAST(regexp_extract(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS user_id, sessionId, song FROM log_events
           WHERE page = 'NextSong' AND song IS NOT NULL)
SELECT a.song AS song_a, b.song AS song_b, count(*) AS sessions
FROM s a JOIN s b ON a.user_id = b.user_id AND a.sessionId = b.sessionId AND a.song < b.song
WHERE a.user_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 20
