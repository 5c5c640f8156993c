-- One row per user id from the latest play; ties to the greatest (level, names, gender).
WITH p AS (
  SELECT TRY_CAST(regexp_extract(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS user_id, ts, level, firstName, lastName, gender
  FROM log_events WHERE page = 'NextSong'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, level DESC NULLS LAST,
      firstName DESC NULLS LAST, lastName DESC NULLS LAST, gender DESC NULLS LAST) AS r
  FROM p WHERE user_id IS NOT NULL)
SELECT user_id, firstName AS first_name, lastName AS last_name, gender, level FROM ranked WHERE r = 1
