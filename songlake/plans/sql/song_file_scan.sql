-- Song lines three folders deep parsed with the declared record types.
WITH l AS (
  SELECT path, line_no, line, json_type(v) = 'OBJECT' AS obj, CASE WHEN json_type(v) = 'OBJECT' THEN v ELSE '{}' END AS j
  FROM (SELECT *, CASE WHEN json_valid(line) THEN line ELSE 'null' END AS v FROM raw_files) WHERE regexp_matches(path, '^song_data/[^/]+/[^/]+/[^/]+/[^/]+\.json$') AND NOT regexp_matches(line, '^\s*$'))
SELECT path, line_no,
       regexp_extract(path, '([^/]+)\.json$', 1) AS track_id,
       CASE WHEN obj AND json_type(j, '$."num_songs"') IN ('UBIGINT', 'BIGINT') THEN CAST(j ->> '$."num_songs"' AS BIGINT) END AS num_songs,
       CASE WHEN obj AND json_type(j, '$."artist_id"') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY') THEN CAST(j ->> '$."artist_id"' AS VARCHAR) END AS artist_id,
       CASE WHEN obj AND json_type(j, '$."artist_latitude"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(j ->> '$."artist_latitude"' AS DOUBLE) END AS artist_latitude,
       CASE WHEN obj AND json_type(j, '$."artist_longitude"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(j ->> '$."artist_longitude"' AS DOUBLE) END AS artist_longitude,
       CASE WHEN obj AND json_type(j, '$."artist_location"') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY') THEN CAST(j ->> '$."artist_location"' AS VARCHAR) END AS artist_location,
       CASE WHEN obj AND json_type(j, '$."artist_name"') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY') THEN CAST(j ->> '$."artist_name"' AS VARCHAR) END AS artist_name,
       CASE WHEN obj AND json_type(j, '$."song_id"') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY') THEN CAST(j ->> '$."song_id"' AS VARCHAR) END AS song_id,
       CASE WHEN obj AND json_type(j, '$."title"') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY') THEN CAST(j ->> '$."title"' AS VARCHAR) END AS title,
       CASE WHEN obj AND json_type(j, '$."duration"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(j ->> '$."duration"' AS DOUBLE) END AS duration,
       CASE WHEN obj AND json_type(j, '$."year"') IN ('UBIGINT', 'BIGINT') THEN CAST(j ->> '$."year"' AS BIGINT) END AS year,
       CASE WHEN NOT obj OR (json_type(j, '$."num_songs"') IS NOT NULL AND json_type(j, '$."num_songs"') <> 'NULL' AND json_type(j, '$."num_songs"') NOT IN ('UBIGINT', 'BIGINT')) OR (json_type(j, '$."artist_id"') IS NOT NULL AND json_type(j, '$."artist_id"') <> 'NULL' AND json_type(j, '$."artist_id"') NOT IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY')) OR (json_type(j, '$."artist_latitude"') IS NOT NULL AND json_type(j, '$."artist_latitude"') <> 'NULL' AND json_type(j, '$."artist_latitude"') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE')) OR (json_type(j, '$."artist_longitude"') IS NOT NULL AND json_type(j, '$."artist_longitude"') <> 'NULL' AND json_type(j, '$."artist_longitude"') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE')) OR (json_type(j, '$."artist_location"') IS NOT NULL AND json_type(j, '$."artist_location"') <> 'NULL' AND json_type(j, '$."artist_location"') NOT IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY')) OR (json_type(j, '$."artist_name"') IS NOT NULL AND json_type(j, '$."artist_name"') <> 'NULL' AND json_type(j, '$."artist_name"') NOT IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY')) OR (json_type(j, '$."song_id"') IS NOT NULL AND json_type(j, '$."song_id"') <> 'NULL' AND json_type(j, '$."song_id"') NOT IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY')) OR (json_type(j, '$."title"') IS NOT NULL AND json_type(j, '$."title"') <> 'NULL' AND json_type(j, '$."title"') NOT IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY')) OR (json_type(j, '$."duration"') IS NOT NULL AND json_type(j, '$."duration"') <> 'NULL' AND json_type(j, '$."duration"') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE')) OR (json_type(j, '$."year"') IS NOT NULL AND json_type(j, '$."year"') <> 'NULL' AND json_type(j, '$."year"') NOT IN ('UBIGINT', 'BIGINT')) THEN line END AS corrupt
FROM l
