-- Ratings credited to the last play before them in their (user, session); plays per song.
WITH d AS (SELECT DISTINCT * FROM log_events),
r AS (SELECT TRY_CAST(regexp_extract(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS user_id, sessionId, ts, itemInSession, page, song,
             CASE WHEN page = 'NextSong' AND song IS NOT NULL THEN song END AS play_song FROM d),
f AS (SELECT *, last_value(play_song IGNORE NULLS) OVER (PARTITION BY user_id, sessionId ORDER BY ts, itemInSession
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS rated_song FROM r),
g AS (SELECT rated_song AS song, count(*) FILTER (WHERE page = 'Thumbs Up') AS ups,
             count(*) FILTER (WHERE page = 'Thumbs Down') AS downs
      FROM f WHERE page IN ('Thumbs Up', 'Thumbs Down') AND rated_song IS NOT NULL GROUP BY 1)
SELECT g.song, g.ups, g.downs, (SELECT count(*) FROM r WHERE r.play_song = g.song) AS plays FROM g
