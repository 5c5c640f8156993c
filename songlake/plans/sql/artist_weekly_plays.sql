-- Plays and listeners per artist and Monday-based UTC week, strict title, artist name and duration match.
WITH c AS (SELECT DISTINCT song_id, title, artist_id, artist_name, duration FROM song_records)
SELECT c.artist_id, CAST(date_trunc('week', CAST(make_timestamp(p.ts * 1000) AS DATE)) AS DATE) AS week_start,
       count(*) AS plays, count(DISTINCT TRY_CAST(regexp_extract(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER)) AS listeners
FROM log_events p JOIN c ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
WHERE p.page = 'NextSong' GROUP BY 1, 2
