-- Artists with more than one distinct description across their records.
SELECT artist_id, count(*) AS descriptions, sum(n)::BIGINT AS records
FROM (SELECT artist_id, artist_name, artist_location, artist_latitude, artist_longitude, count(*) AS n
      FROM song_records GROUP BY ALL)
GROUP BY artist_id HAVING count(*) > 1
