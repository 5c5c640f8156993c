-- Songs and artists per release year of the song dimension.
SELECT year, count(DISTINCT song_id) AS songs, count(DISTINCT artist_id) AS artists
FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records) GROUP BY year
