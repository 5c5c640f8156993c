-- Plays matched on title, artist name and duration; surrogate key left out.
WITH p AS (
  SELECT *, make_timestamp((ts // 1000) * 1000000) AS t FROM log_events WHERE page = 'NextSong'),
c AS (SELECT DISTINCT song_id, title, artist_id, artist_name, duration FROM song_records)
SELECT strftime(p.t, '%Y-%m-%d %H:%M:%S') AS start_time, TRY_CAST(regexp_extract(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS user_id, p.level,
       c.song_id, c.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent,
       year(p.t)::INT AS year, month(p.t)::INT AS month
FROM p JOIN c ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
