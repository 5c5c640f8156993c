-- Time dimension with December 2018 replaced by the plays of user id text '77'.
WITH p AS (SELECT make_timestamp((ts // 1000) * 1000000) AS t, userId FROM log_events WHERE page = 'NextSong'),
d AS (SELECT strftime(t, '%Y-%m-%d %H:%M:%S') AS start_time, hour(t)::INT AS hour, day(t)::INT AS day,
             week(t)::INT AS week, month(t)::INT AS month, year(t)::INT AS year,
             (dayofweek(t) + 1)::INT AS weekday, userId FROM p)
SELECT start_time, hour, day, week, month, year, weekday FROM d
WHERE NOT (year = 2018 AND month = 12) OR userId = '77'
