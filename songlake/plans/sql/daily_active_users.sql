-- Per UTC date: distinct known users, those with a paid row, and all plays.
WITH r AS (SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS date, TRY_CAST(regexp_extract(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS user_id, level, page FROM log_events)
SELECT date, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (WHERE level = 'paid') AS paid_users,
       count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM r GROUP BY date HAVING count(user_id) > 0
