-- Consecutive play pairs within (user, app session) over distinct rows.
WITH d AS (SELECT DISTINCT * FROM log_events),
p AS (SELECT TRY_CAST(regexp_extract(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS user_id, sessionId, ts, itemInSession, song FROM d
      WHERE page = 'NextSong' AND song IS NOT NULL),
q AS (SELECT song AS to_song, lag(song) OVER (PARTITION BY user_id, sessionId ORDER BY ts, itemInSession, song) AS from_song
      FROM p WHERE user_id IS NOT NULL),
c AS (SELECT from_song, to_song, count(*) AS transitions FROM q WHERE from_song IS NOT NULL GROUP BY 1, 2)
SELECT from_song, to_song, transitions, transitions / sum(transitions) OVER (PARTITION BY from_song) AS share FROM c
