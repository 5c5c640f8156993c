-- Calendar breakdown of every play's start second, in UTC.
SELECT strftime(t, '%Y-%m-%d %H:%M:%S') AS start_time, hour(t)::INT AS hour, day(t)::INT AS day,
       week(t)::INT AS week, month(t)::INT AS month, year(t)::INT AS year,
       (dayofweek(t) + 1)::INT AS weekday
FROM (SELECT make_timestamp((ts // 1000) * 1000000) AS t FROM log_events WHERE page = 'NextSong')
