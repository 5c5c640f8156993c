-- Songs, titles and known release years per artist.
SELECT artist_id, count(DISTINCT song_id) AS songs, count(DISTINCT title) AS titles,
       min(year) FILTER (WHERE year <> 0) AS first_year, max(year) FILTER (WHERE year <> 0) AS last_year
FROM song_records GROUP BY artist_id
