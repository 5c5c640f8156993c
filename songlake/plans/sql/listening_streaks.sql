-- Play days and the longest run of consecutive play days per known user.
WITH d AS (SELECT DISTINCT TRY_CAST(regexp_extract(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS user_id, CAST(make_timestamp(ts * 1000) AS DATE) AS d
           FROM log_events WHERE page = 'NextSong'),
i AS (SELECT user_id, d, d - CAST(row_number() OVER (PARTITION BY user_id ORDER BY d) AS INTEGER) AS grp
      FROM d WHERE user_id IS NOT NULL),
s AS (SELECT user_id, count(*) AS n, min(d) AS start FROM i GROUP BY user_id, grp),
b AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, start) AS k,
             sum(n) OVER (PARTITION BY user_id) AS play_days FROM s)
SELECT user_id, play_days::BIGINT AS play_days, n AS longest_streak, start AS streak_start FROM b WHERE k = 1
