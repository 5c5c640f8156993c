-- Each paying listener's month is one unit, divided over their plays and each play's matching catalogue artists.
WITH p AS (SELECT row_number() OVER () AS play, strftime(make_timestamp(ts * 1000), '%Y-%m') AS month, song, artist, length,
                  TRY_CAST(regexp_extract(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS user_id
           FROM (SELECT DISTINCT * FROM log_events WHERE page = 'NextSong' AND level = 'paid')),
w AS (SELECT *, 1.0::DOUBLE / count(*) OVER (PARTITION BY month, user_id) AS part FROM p WHERE user_id IS NOT NULL),
c AS (SELECT DISTINCT title, artist_name, duration, artist_id FROM song_records WHERE artist_id IS NOT NULL),
m AS (SELECT w.*, c.artist_id, count(*) OVER (PARTITION BY play) AS artists
      FROM w LEFT JOIN c ON w.song = c.title AND w.artist = c.artist_name AND w.length = c.duration)
SELECT month, artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners, sum(part / artists) AS units FROM m GROUP BY 1, 2
