-- Verdict of every log line: malformed, bad_type, missing_ts, missing_page or ok.
WITH l AS (
  SELECT path, line_no, line, json_type(v) = 'OBJECT' AS obj, CASE WHEN json_type(v) = 'OBJECT' THEN v ELSE '{}' END AS j
  FROM (SELECT *, CASE WHEN json_valid(line) THEN line ELSE 'null' END AS v FROM raw_files) WHERE regexp_matches(path, '^log_data/([^/]+/[^/]+/)?[^/]+\.json$') AND NOT regexp_matches(line, '^\s*$'))
SELECT path, line_no,
       CASE WHEN NOT obj THEN 'malformed'
            WHEN (json_type(j, '$."artist"') IS NOT NULL AND json_type(j, '$."artist"') <> 'NULL' AND json_type(j, '$."artist"') NOT IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY')) OR (json_type(j, '$."auth"') IS NOT NULL AND json_type(j, '$."auth"') <> 'NULL' AND json_type(j, '$."auth"') NOT IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY')) OR (json_type(j, '$."firstName"') IS NOT NULL AND json_type(j, '$."firstName"') <> 'NULL' AND json_type(j, '$."firstName"') NOT IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY')) OR (json_type(j, '$."gender"') IS NOT NULL AND json_type(j, '$."gender"') <> 'NULL' AND json_type(j, '$."gender"') NOT IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY')) OR (json_type(j, '$."itemInSession"') IS NOT NULL AND json_type(j, '$."itemInSession"') <> 'NULL' AND json_type(j, '$."itemInSession"') NOT IN ('UBIGINT', 'BIGINT')) OR (json_type(j, '$."lastName"') IS NOT NULL AND json_type(j, '$."lastName"') <> 'NULL' AND json_type(j, '$."lastName"') NOT IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY')) OR (json_type(j, '$."length"') IS NOT NULL AND json_type(j, '$."length"') <> 'NULL' AND json_type(j, '$."length"') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE')) OR (json_type(j, '$."level"') IS NOT NULL AND json_type(j, '$."level"') <> 'NULL' AND json_type(j, '$."level"') NOT IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY')) OR (json_type(j, '$."location"') IS NOT NULL AND json_type(j, '$."location"') <> 'NULL' AND json_type(j, '$."location"') NOT IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY')) OR (json_type(j, '$."method"') IS NOT NULL AND json_type(j, '$."method"') <> 'NULL' AND json_type(j, '$."method"') NOT IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY')) OR (json_type(j, '$."page"') IS NOT NULL AND json_type(j, '$."page"') <> 'NULL' AND json_type(j, '$."page"') NOT IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY')) OR (json_type(j, '$."registration"') IS NOT NULL AND json_type(j, '$."registration"') <> 'NULL' AND json_type(j, '$."registration"') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE')) OR (json_type(j, '$."sessionId"') IS NOT NULL AND json_type(j, '$."sessionId"') <> 'NULL' AND json_type(j, '$."sessionId"') NOT IN ('UBIGINT', 'BIGINT')) OR (json_type(j, '$."song"') IS NOT NULL AND json_type(j, '$."song"') <> 'NULL' AND json_type(j, '$."song"') NOT IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY')) OR (json_type(j, '$."status"') IS NOT NULL AND json_type(j, '$."status"') <> 'NULL' AND json_type(j, '$."status"') NOT IN ('UBIGINT', 'BIGINT')) OR (json_type(j, '$."ts"') IS NOT NULL AND json_type(j, '$."ts"') <> 'NULL' AND json_type(j, '$."ts"') NOT IN ('UBIGINT', 'BIGINT')) OR (json_type(j, '$."userAgent"') IS NOT NULL AND json_type(j, '$."userAgent"') <> 'NULL' AND json_type(j, '$."userAgent"') NOT IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY')) OR (json_type(j, '$."userId"') IS NOT NULL AND json_type(j, '$."userId"') <> 'NULL' AND json_type(j, '$."userId"') NOT IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'OBJECT', 'ARRAY')) THEN 'bad_type'
            WHEN json_type(j, '$."ts"') IS NULL OR json_type(j, '$."ts"') = 'NULL' THEN 'missing_ts'
            WHEN json_type(j, '$."page"') IS NULL OR json_type(j, '$."page"') = 'NULL' THEN 'missing_page'
            ELSE 'ok' END AS verdict
FROM l
