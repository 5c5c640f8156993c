-- Catalogue rows equal in every column kept once.
SELECT DISTINCT * FROM song_records
