-- Per filing date of daily log files: lines, late and early lines, and the worst delay in hours.
WITH s AS (WITH l AS (
  SELECT path, line_no, line, json_type(v) = 'OBJECT' AS obj, CASE WHEN json_type(v) = 'OBJECT' THEN v ELSE '{}' END AS j
  FROM (SELECT *, CASE WHEN json_valid(line) THEN line ELSE 'null' END AS v FROM raw_files) WHERE regexp_matches(path, '^log_data/([^/]+/[^/]+/)?[^/]+\.json$') AND NOT regexp_matches(line, '^\s*$'))
SELECT path, line_no,
       CASE WHEN obj AND json_type(j, '$."ts"') IN ('UBIGINT', 'BIGINT') THEN CAST(j ->> '$."ts"' AS BIGINT) END AS ts,
       CASE WHEN NOT obj OR (json_type(j, '$."ts"') IS NOT NULL AND json_type(j, '$."ts"') <> 'NULL' AND json_type(j, '$."ts"') NOT IN ('UBIGINT', 'BIGINT')) THEN line END AS corrupt
FROM l),
d AS (SELECT CAST(regexp_extract(path, '(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})-events[^/]*$', 2) AS DATE) AS file_date, ts
      FROM s WHERE ts IS NOT NULL AND regexp_matches(path, '(^|/)[0-9]{4}-[0-9]{2}-[0-9]{2}-events[^/]*$'))
SELECT file_date, count(*) AS lines,
       count(*) FILTER (WHERE CAST(make_timestamp(ts * 1000) AS DATE) < file_date) AS late_lines,
       count(*) FILTER (WHERE CAST(make_timestamp(ts * 1000) AS DATE) > file_date) AS early_lines,
       max((epoch_ms(CAST(file_date AS TIMESTAMP)) - ts) / 3600000.0)
           FILTER (WHERE CAST(make_timestamp(ts * 1000) AS DATE) < file_date) AS max_late_hours
FROM d GROUP BY file_date
