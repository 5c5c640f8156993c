-- Plays, listeners and songs per artist under strict title, artist name and duration matching.
WITH c AS (SELECT DISTINCT song_id, title, artist_id, artist_name, duration FROM song_records)
SELECT c.artist_id, count(*) AS plays, count(DISTINCT TRY_CAST(regexp_extract(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER)) AS listeners, count(DISTINCT c.song_id) AS songs
FROM log_events p JOIN c ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
WHERE p.page = 'NextSong' GROUP BY c.artist_id
