-- Periods of constant level per known user, ordered by ts with free before paid.
WITH r AS (SELECT TRY_CAST(regexp_extract(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS user_id, ts, level,
                  CASE level WHEN 'free' THEN 0 WHEN 'paid' THEN 1 ELSE 2 END AS rk FROM log_events),
o AS (SELECT *, CASE WHEN lag(level) OVER w IS NOT DISTINCT FROM level THEN 0 ELSE 1 END AS new
      FROM r WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts, rk, level)),
p AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ts, rk, level, new DESC ROWS UNBOUNDED PRECEDING) AS pid FROM o),
g AS (SELECT user_id, pid, min(level) AS level, min(ts) AS valid_from, count(*) AS events FROM p GROUP BY user_id, pid)
SELECT user_id, level, valid_from, lead(valid_from) OVER (PARTITION BY user_id ORDER BY pid) AS valid_to, events FROM g
