-- Distinct song descriptions of the catalogue.
SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records
