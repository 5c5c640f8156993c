-- Current level, number of level changes and last event time per known user.
WITH r AS (SELECT TRY_CAST(regexp_extract(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS user_id, ts, level,
                  CASE level WHEN 'free' THEN 0 WHEN 'paid' THEN 1 ELSE 2 END AS rk FROM log_events),
o AS (SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY ts, rk, level) AS prev,
             row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, rk DESC, level DESC) AS back
      FROM r WHERE user_id IS NOT NULL)
SELECT user_id, max(level) FILTER (WHERE back = 1) AS level,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> level) AS level_changes, max(ts) AS last_ts
FROM o GROUP BY user_id
