-- Plays and listeners per UTC weekday, 1 = Sunday.
SELECT (dayofweek(make_timestamp(ts * 1000)) + 1)::INT AS weekday, count(*) AS plays,
       count(DISTINCT TRY_CAST(regexp_extract(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER)) AS listeners
FROM log_events WHERE page = 'NextSong' GROUP BY 1
