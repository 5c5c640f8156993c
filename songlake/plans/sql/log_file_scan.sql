-- Log lines of both layouts parsed with the declared event types.
WITH l AS (
  SELECT path, line_no, line, json_type(v) = 'OBJECT' AS obj, CASE WHEN json_type(v) = 'OBJECT' THEN v ELSE '{}' END AS j
  FROM (SELECT *, CASE WHEN json_valid(line) THEN line ELSE 'null' END AS v FROM raw_files) WHERE regexp_matches(path, '^log_data/([^/]+/[^/]+/)?[^/]+\.json$') AND NOT regexp_matches(line, '^\s*$'))
SELECT path, line_no,
       CASE WHEN obj AND json_type(j, '$."artist"') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY') THEN CAST(j ->> '$."artist"' AS VARCHAR) END AS artist,
       CASE WHEN obj AND json_type(j, '$."auth"') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY') THEN CAST(j ->> '$."auth"' AS VARCHAR) END AS auth,
       CASE WHEN obj AND json_type(j, '$."firstName"') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY') THEN CAST(j ->> '$."firstName"' AS VARCHAR) END AS firstName,
       CASE WHEN obj AND json_type(j, '$."gender"') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY') THEN CAST(j ->> '$."gender"' AS VARCHAR) END AS gender,
       CASE WHEN obj AND json_type(j, '$."itemInSession"') IN ('UBIGINT', 'BIGINT') THEN CAST(j ->> '$."itemInSession"' AS BIGINT) END AS itemInSession,
       CASE WHEN obj AND json_type(j, '$."lastName"') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY') THEN CAST(j ->> '$."lastName"' AS VARCHAR) END AS lastName,
       CASE WHEN obj AND json_type(j, '$."length"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(j ->> '$."length"' AS DOUBLE) END AS length,
       CASE WHEN obj AND json_type(j, '$."level"') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY') THEN CAST(j ->> '$."level"' AS VARCHAR) END AS level,
       CASE WHEN obj AND json_type(j, '$."location"') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY') THEN CAST(j ->> '$."location"' AS VARCHAR) END AS location,
       CASE WHEN obj AND json_type(j, '$."method"') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY') THEN CAST(j ->> '$."method"' AS VARCHAR) END AS method,
       CASE WHEN obj AND json_type(j, '$."page"') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY') THEN CAST(j ->> '$."page"' AS VARCHAR) END AS page,
       CASE WHEN obj AND json_type(j, '$."registration"') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(j ->> '$."registration"' AS DOUBLE) END AS registration,
       CASE WHEN obj AND json_type(j, '$."sessionId"') IN ('UBIGINT', 'BIGINT') THEN CAST(j ->> '$."sessionId"' AS BIGINT) END AS sessionId,
       CASE WHEN obj AND json_type(j, '$."song"') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY') THEN CAST(j ->> '$."song"' AS VARCHAR) END AS song,
       CASE WHEN obj AND json_type(j, '$."status"') IN ('UBIGINT', 'BIGINT') THEN CAST(j ->> '$."status"' AS BIGINT) END AS status,
       CASE WHEN obj AND json_type(j, '$."ts"') IN ('UBIGINT', 'BIGINT') THEN CAST(j ->> '$."ts"' AS BIGINT) END AS ts,
       CASE WHEN obj AND json_type(j, '$."userAgent"') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY') THEN CAST(j ->> '$."userAgent"' AS VARCHAR) END AS userAgent,
       CASE WHEN obj AND json_type(j, '$."userId"') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY') THEN CAST(j ->> '$."userId"' AS VARCHAR) END AS userId,
       CASE WHEN NOT obj OR (json_type(j, '$."artist"') IS NOT NULL AND json_type(j, '$."artist"') <> 'NULL' AND json_type(j, '$."artist"') NOT IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY')) OR (json_type(j, '$."auth"') IS NOT NULL AND json_type(j, '$."auth"') <> 'NULL' AND json_type(j, '$."auth"') NOT IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY')) OR (json_type(j, '$."firstName"') IS NOT NULL AND json_type(j, '$."firstName"') <> 'NULL' AND json_type(j, '$."firstName"') NOT IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY')) OR (json_type(j, '$."gender"') IS NOT NULL AND json_type(j, '$."gender"') <> 'NULL' AND json_type(j, '$."gender"') NOT IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY')) OR (json_type(j, '$."itemInSession"') IS NOT NULL AND json_type(j, '$."itemInSession"') <> 'NULL' AND json_type(j, '$."itemInSession"') NOT IN ('UBIGINT', 'BIGINT')) OR (json_type(j, '$."lastName"') IS NOT NULL AND json_type(j, '$."lastName"') <> 'NULL' AND json_type(j, '$."lastName"') NOT IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY')) OR (json_type(j, '$."length"') IS NOT NULL AND json_type(j, '$."length"') <> 'NULL' AND json_type(j, '$."length"') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE')) OR (json_type(j, '$."level"') IS NOT NULL AND json_type(j, '$."level"') <> 'NULL' AND json_type(j, '$."level"') NOT IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY')) OR (json_type(j, '$."location"') IS NOT NULL AND json_type(j, '$."location"') <> 'NULL' AND json_type(j, '$."location"') NOT IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY')) OR (json_type(j, '$."method"') IS NOT NULL AND json_type(j, '$."method"') <> 'NULL' AND json_type(j, '$."method"') NOT IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY')) OR (json_type(j, '$."page"') IS NOT NULL AND json_type(j, '$."page"') <> 'NULL' AND json_type(j, '$."page"') NOT IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY')) OR (json_type(j, '$."registration"') IS NOT NULL AND json_type(j, '$."registration"') <> 'NULL' AND json_type(j, '$."registration"') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE')) OR (json_type(j, '$."sessionId"') IS NOT NULL AND json_type(j, '$."sessionId"') <> 'NULL' AND json_type(j, '$."sessionId"') NOT IN ('UBIGINT', 'BIGINT')) OR (json_type(j, '$."song"') IS NOT NULL AND json_type(j, '$."song"') <> 'NULL' AND json_type(j, '$."song"') NOT IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY')) OR (json_type(j, '$."status"') IS NOT NULL AND json_type(j, '$."status"') <> 'NULL' AND json_type(j, '$."status"') NOT IN ('UBIGINT', 'BIGINT')) OR (json_type(j, '$."ts"') IS NOT NULL AND json_type(j, '$."ts"') <> 'NULL' AND json_type(j, '$."ts"') NOT IN ('UBIGINT', 'BIGINT')) OR (json_type(j, '$."userAgent"') IS NOT NULL AND json_type(j, '$."userAgent"') <> 'NULL' AND json_type(j, '$."userAgent"') NOT IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY')) OR (json_type(j, '$."userId"') IS NOT NULL AND json_type(j, '$."userId"') <> 'NULL' AND json_type(j, '$."userId"') NOT IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY')) THEN line END AS corrupt
FROM l
