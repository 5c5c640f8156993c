-- Weekly retention by the level of the first play, over users whose week the log covers to its end.
WITH p AS (
  SELECT TRY_CAST(regexp_extract(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS user_id, ts, level FROM log_events WHERE page = 'NextSong'
), f AS (
  SELECT user_id, min(ts) AS start, arg_min(level, (ts, level)) AS level FROM p WHERE user_id IS NOT NULL GROUP BY user_id
), w AS (
  SELECT f.*, k.week::INT AS week FROM f, range(0, 600) AS k(week)
  WHERE start + (k.week + 1) * 604800000 <= (SELECT max(ts) FROM log_events)
), r AS (
  SELECT w.level, w.week, w.user_id,
         EXISTS (SELECT 1 FROM p WHERE p.user_id = w.user_id AND (p.ts - w.start) // 604800000 = w.week) AS played
  FROM w
)
SELECT level, week, count(*) AS users, count(*) FILTER (WHERE played) AS retained,
       count(*) FILTER (WHERE played) / count(*) AS retention
FROM r GROUP BY level, week HAVING bool_or(played)
