-- One artist row per distinct song record (all columns but track_id).
SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM (SELECT DISTINCT num_songs, artist_id, artist_latitude, artist_longitude, artist_location,
                      artist_name, song_id, title, duration, year
      FROM song_records)
