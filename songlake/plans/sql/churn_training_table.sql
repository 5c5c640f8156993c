-- Each active user at every Monday 00:00 UTC: the last 7 and 28 days' behaviour, and whether they cancel in the next 28.
WITH e AS (
  SELECT TRY_CAST(regexp_extract(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS user_id, ts, page, level
  FROM (SELECT DISTINCT * FROM log_events)
), l AS (
  SELECT min(ts) AS first, max(ts) AS last FROM log_events
), mondays AS (  -- 5 January 1970 was a Monday
  SELECT (4 + 7 * week) AS day, (4 + 7 * week) * 86400000 AS at FROM range(0, 6000) AS w(week), l
  WHERE (4 + 7 * week) * 86400000 BETWEEN first AND last
), gone AS (
  SELECT user_id, min(ts) AS ts FROM e WHERE page = 'Cancellation Confirmation' GROUP BY user_id
)
SELECT e.user_id, DATE '1970-01-01' + CAST(m.day AS INTEGER) AS snapshot,
       count(*) FILTER (WHERE e.page = 'NextSong' AND e.ts >= m.at - 7 * 86400000) AS plays_7d,
       count(*) FILTER (WHERE e.page = 'NextSong') AS plays_28d,
       count(DISTINCT e.ts // 86400000) AS active_days,
       count(*) FILTER (WHERE e.page = 'Thumbs Down') AS thumbs_down,
       count(*) FILTER (WHERE e.page = 'Roll Advert') AS adverts,
       arg_max(e.level, (e.ts, e.level)) AS level,
       CASE WHEN m.at + 2419200000 <= any_value(l.last) THEN coalesce(any_value(g.ts) < m.at + 2419200000, false) END AS cancels
FROM mondays m JOIN e ON e.ts >= m.at - 2419200000 AND e.ts < m.at CROSS JOIN l LEFT JOIN gone g ON g.user_id = e.user_id
WHERE e.user_id IS NOT NULL AND (g.ts IS NULL OR g.ts >= m.at)
GROUP BY e.user_id, m.day, m.at
