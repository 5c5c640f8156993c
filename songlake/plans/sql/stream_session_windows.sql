-- Per known user, sessions split where the gap to the previous row is 30 minutes or more.
WITH r AS (SELECT TRY_CAST(regexp_extract(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS user_id, ts FROM log_events),
g AS (SELECT user_id, ts, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) < 1800000 THEN 0 ELSE 1 END AS new
      FROM r WHERE user_id IS NOT NULL),
s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ts, new DESC ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, make_timestamp(min(ts) * 1000) AS session_start, make_timestamp((max(ts) + 1800000) * 1000) AS session_end,
       count(*) AS events
FROM s GROUP BY user_id, sid
