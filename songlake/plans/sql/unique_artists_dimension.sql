-- One artist row: the description on most distinct records, ties to the greatest description.
WITH rec AS (
  SELECT DISTINCT num_songs, artist_id, artist_latitude, artist_longitude, artist_location,
                  artist_name, song_id, title, duration, year FROM song_records),
cnt AS (
  SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude, count(*) AS n
  FROM rec GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY n DESC,
      artist_name DESC NULLS LAST, artist_location DESC NULLS LAST,
      artist_latitude DESC NULLS LAST, artist_longitude DESC NULLS LAST) AS r FROM cnt)
SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM ranked WHERE r = 1
