-- Catalogue titles carried by two or more songs, with their plays.
WITH s AS (
  SELECT title, count(DISTINCT song_id) AS songs, count(DISTINCT artist_id) AS artists
  FROM song_records WHERE title IS NOT NULL GROUP BY title HAVING count(DISTINCT song_id) >= 2)
SELECT s.title, s.songs, s.artists,
       (SELECT count(*) FROM log_events l WHERE l.page = 'NextSong' AND l.song = s.title) AS plays
FROM s
